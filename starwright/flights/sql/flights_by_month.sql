SELECT anio, mes, count(*) AS flights FROM {{flights/labelled_facts}} WHERE has_departure GROUP BY ALL
