SELECT table_name, key_kind, to_json(parts)::VARCHAR AS key_value, count(*) AS occurrences,
    list_count(parts) < len(parts) AS has_null
FROM (
    SELECT table_name, 'natural' AS key_kind, natural_key AS parts FROM {{flights/stored_members}}
    UNION ALL SELECT table_name, 'primary', [id::VARCHAR] FROM {{flights/stored_members}}
    UNION ALL SELECT 'fact_vuelos', 'primary', [id_hecho::VARCHAR] FROM fact_vuelos
)
GROUP BY table_name, key_kind, parts
HAVING has_null OR occurrences > 1
