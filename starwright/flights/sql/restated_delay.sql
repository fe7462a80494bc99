WITH tickets AS {{flights/accepted_tickets}}, first_airlines AS (
    SELECT DISTINCT ON (airline_code) * FROM dim_aerolinea ORDER BY id_aerolinea
), first_times AS (
    SELECT DISTINCT ON (fecha, hora) *, fecha::VARCHAR || ' ' || hora AS instant FROM dim_tiempo ORDER BY id_tiempo
), facts AS (
    SELECT anio, mes, nombre_aerolinea, airport_code, delay_min, true AS was_stored
    FROM fact_vuelos JOIN dim_aerolinea USING (id_aerolinea)
    JOIN dim_aeropuerto ON id_aeropuerto = id_aeropuerto_destino JOIN dim_tiempo ON id_tiempo = id_fecha_salida
    UNION ALL
    SELECT if(id_tiempo IS NULL, year(departure_datetime)::INTEGER, anio),
        if(id_tiempo IS NULL, month(departure_datetime)::INTEGER, mes),
        if(known.id_aerolinea IS NULL, added.nombre_aerolinea, known.nombre_aerolinea),
        destination_airport, delay_min, false
    FROM tickets LEFT JOIN first_times ON instant = strftime(departure_datetime, '%Y-%m-%d %H:%M:%S')
    LEFT JOIN first_airlines known ON known.airline_code = tickets.airline_code
    LEFT JOIN {{flights/airline_dimension}} added ON added.airline_code = tickets.airline_code
)
SELECT anio, nombre_aerolinea, count(*) AS flights, sum(delay_min) AS total_delay,
    total_delay / nullif(sum(total_delay) OVER (PARTITION BY anio), 0) AS share,
    count(*) FILTER (was_stored) AS flights_before, sum(delay_min) FILTER (was_stored) AS delay_before
FROM facts
WHERE nombre_aerolinea IN ('Aerovelmar', 'Brumaval Air', 'Líneas Ñandiral')
    AND airport_code IN ('QAV', 'XEL', 'QOM', 'XUN', 'QIR', 'XAD') AND mes BETWEEN 3 AND 10
GROUP BY anio, nombre_aerolinea
