SELECT {{functions/title_case table_name}} AS tabla, row_count AS total_registros
FROM {{flights/row_counts}}
ORDER BY total_registros DESC, tabla
