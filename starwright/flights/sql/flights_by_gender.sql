SELECT genero, count(*) AS total_vuelos
FROM {{flights/labelled_facts}}
WHERE has_passenger
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS FIRST
