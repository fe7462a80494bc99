SELECT table_name, count(id) AS row_count
FROM {{flights/table_names}}
LEFT JOIN (
    SELECT table_name, id FROM {{flights/stored_members}} UNION ALL SELECT 'fact_vuelos', id_hecho FROM fact_vuelos
) USING (table_name)
GROUP BY table_name
