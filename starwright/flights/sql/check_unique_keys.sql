WITH members AS {{flights/stored_members}}, key_values AS (
    SELECT table_name, 'natural' AS key_kind, is_complete, count(*) AS uses
    FROM members GROUP BY table_name, natural_key, is_complete
    UNION ALL SELECT table_name, 'primary', id IS NOT NULL, count(*) FROM members GROUP BY table_name, id
    UNION ALL SELECT 'fact_vuelos', 'primary', id_hecho IS NOT NULL, count(*) FROM fact_vuelos GROUP BY id_hecho
), checks AS (
    SELECT table_name, 'primary' AS key_kind FROM {{flights/table_names}}
    UNION SELECT table_name, 'natural' FROM {{flights/roles}}
)
SELECT table_name, key_kind, coalesce(sum(uses), 0)::BIGINT AS row_count,
    coalesce(sum(uses) FILTER (NOT is_complete), 0)::BIGINT AS null_rows,
    count(*) FILTER (is_complete AND uses > 1) AS repeated_keys,
    coalesce(sum(uses - 1) FILTER (is_complete), 0)::BIGINT AS surplus_rows,
    null_rows = 0 AND repeated_keys = 0 AS passed
FROM checks LEFT JOIN key_values USING (table_name, key_kind)
GROUP BY table_name, key_kind
