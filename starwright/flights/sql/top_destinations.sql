SELECT destination AS aeropuerto_destino, count(*) AS cantidad_vuelos
FROM {{flights/labelled_facts}}
WHERE has_destination
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS FIRST
LIMIT 5
