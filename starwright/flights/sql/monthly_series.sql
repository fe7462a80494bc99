SELECT date_role, anio, mes, count(*) AS flights, sum(delay_min) AS total_delay,
    avg(ticket_price_usd_est) AS avg_price, avg(duration_min) AS avg_duration
FROM (
    SELECT 'departure' AS date_role, id_fecha_salida AS id_tiempo, * FROM fact_vuelos
    UNION ALL SELECT 'arrival', id_fecha_llegada, * FROM fact_vuelos
    UNION ALL SELECT 'booking', id_fecha_reserva, * FROM fact_vuelos
)
JOIN dim_tiempo USING (id_tiempo)
WHERE anio IS NOT NULL AND mes IS NOT NULL
GROUP BY ALL
