-- One row for each fact and each role, with the id that it holds there.
SELECT id_hecho, column_name, table_name, id
FROM fact_vuelos UNPIVOT INCLUDE NULLS (id FOR column_name IN (COLUMNS('^id_[^h]')))
JOIN {{flights/roles}} USING (column_name)
