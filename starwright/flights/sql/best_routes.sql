-- Each airline's three best routes among the given flights.
SELECT nombre_aerolinea, origin AS origen, destination AS destino,
    sum(ticket_price_usd_est) AS ingresos_ruta_usd, count(*) AS total_vuelos,
    (row_number() OVER (
        PARTITION BY nombre_aerolinea
        ORDER BY round(sum(ticket_price_usd_est), 2) DESC NULLS LAST, origin NULLS FIRST, destination NULLS FIRST
    ))::INT AS ranking_interno
FROM $value
WHERE upper(rtrim(status, ' ')) <> 'CANCELLED'
GROUP BY nombre_aerolinea, origin, destination
QUALIFY ranking_interno <= 3
