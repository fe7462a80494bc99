SELECT anio, mes, sum(delay_min) AS total_delay FROM {{flights/labelled_facts}} WHERE has_departure GROUP BY ALL
