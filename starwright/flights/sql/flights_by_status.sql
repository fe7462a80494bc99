SELECT status AS estado_vuelo, count(*) AS numero_de_vuelos FROM fact_vuelos GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST
