SELECT anio, mes, avg(duration_min) AS avg_duration FROM {{flights/labelled_facts}} WHERE has_departure GROUP BY ALL
