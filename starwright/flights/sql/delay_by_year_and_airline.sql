SELECT anio, nombre_aerolinea, count(*) AS flights, sum(delay_min) AS total_delay,
    sum(delay_min) / nullif(sum(sum(delay_min)) OVER (PARTITION BY anio), 0) AS share
FROM {{flights/labelled_facts}}
WHERE has_airline AND has_departure
GROUP BY anio, nombre_aerolinea
