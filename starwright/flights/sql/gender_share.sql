WITH flights AS (SELECT * FROM fact_vuelos JOIN dim_pasajero USING (id_pasajero)), segments AS (
    SELECT 'all' AS breakdown, 'all' AS segment, genero FROM flights
    UNION ALL SELECT 'nationality', nacionalidad, genero FROM flights
    UNION ALL SELECT 'destination', airport_code, genero
    FROM flights JOIN dim_aeropuerto ON id_aeropuerto = id_aeropuerto_destino
    UNION ALL SELECT 'class', clase, genero FROM flights JOIN dim_cabina USING (id_cabina)
)
SELECT breakdown, segment, genero, count(*) AS flights,
    count(*) / sum(count(*)) OVER (PARTITION BY breakdown, segment) AS share
FROM segments
WHERE segment IS NOT NULL
GROUP BY breakdown, segment, genero
