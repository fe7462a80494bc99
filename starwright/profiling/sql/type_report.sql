WITH kinds AS (
    SELECT table_name, column_name, CASE
        WHEN {{functions/null_if_missing cell}} IS NULL THEN NULL
        WHEN regexp_full_match({{functions/strip cell}}, '[+-]?[0-9]{1,18}') THEN 'integer'
        WHEN {{functions/parse_number cell}} IS NOT NULL THEN 'decimal'
        WHEN lower({{functions/strip cell}}) IN ('true', 'false') THEN 'boolean'
        WHEN {{functions/timestamp_readings cell}}.month_first IS NOT NULL THEN 'datetime'
        ELSE 'text'
    END AS kind
    FROM {{profiling/raw_cells}}
)
SELECT table_name, column_name, count(*) FILTER (kind = 'integer') AS integers,
    count(*) FILTER (kind = 'decimal') AS decimals, count(*) FILTER (kind = 'boolean') AS booleans,
    count(*) FILTER (kind = 'datetime') AS datetimes, count(*) FILTER (kind = 'text') AS texts,
    CASE count(kind)
        WHEN 0 THEN 'string'
        WHEN integers THEN 'bigint'
        WHEN integers + decimals THEN 'double'
        WHEN booleans THEN 'boolean'
        WHEN datetimes THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM kinds
GROUP BY table_name, column_name
