SELECT anio, mes, (row_number() OVER (PARTITION BY anio, mes ORDER BY count(*) DESC, destination))::INT AS place,
    destination, count(*) AS flights, count(*) / sum(count(*)) OVER (PARTITION BY anio, mes) AS share
FROM {{flights/labelled_facts}}
WHERE anio IS NOT NULL AND mes IS NOT NULL AND destination IS NOT NULL
GROUP BY anio, mes, destination
QUALIFY place <= 5
