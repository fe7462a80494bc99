SELECT table_name, column_name, count(*) FILTER (is_cell) AS row_count,
    count(*) FILTER (is_cell AND cell IS NULL) AS null_cells,
    count(*) FILTER ({{functions/strip cell}} = '') AS blank_cells,
    count(*) FILTER ({{functions/is_marker cell}}) AS marker_cells
FROM {{profiling/raw_cells}}
GROUP BY table_name, column_name
