-- Every text cell of the three raw tables, and for each column one more row that is no cell.
SELECT 'raw_flights' AS table_name, column_name, cell, true AS is_cell
FROM raw_flights UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, batch_no, received_at))))
UNION ALL SELECT 'raw_customers', *, true
FROM raw_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_jobs', *, true
FROM raw_jobs UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_flights', column_name, NULL, false FROM (DESCRIBE raw_flights) WHERE column_type = 'VARCHAR'
UNION ALL SELECT 'raw_customers', column_name, NULL, false FROM (DESCRIBE raw_customers)
UNION ALL SELECT 'raw_jobs', column_name, NULL, false FROM (DESCRIBE raw_jobs)
