FROM (
    SELECT coalesce(sum(copies - 1), 0)::BIGINT AS duplicate,
        count(*) FILTER (id_cliente IS NULL) AS missing_id,
        count(id_cliente) FILTER (nombre IS NULL) AS missing_name,
        count(id_cliente || nombre) FILTER (genero IS NULL) AS missing_gender,
        count(id_cliente || nombre || genero) AS kept
    FROM {{customers/distinct_rows}}
) UNPIVOT (row_count FOR outcome IN (COLUMNS(*)))
