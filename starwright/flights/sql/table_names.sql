SELECT table_name FROM {{flights/roles}} UNION SELECT 'fact_vuelos'
