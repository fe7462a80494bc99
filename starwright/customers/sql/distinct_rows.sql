SELECT *, count(*) AS copies FROM (SELECT {{functions/null_if_marker COLUMNS(*)}} FROM raw_customers) GROUP BY ALL
