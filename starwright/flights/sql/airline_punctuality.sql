SELECT nombre_aerolinea, anio, count(*) AS departures, count(*) FILTER (flown = 0) AS cancelled,
    count(*) FILTER (delay <= 15) / nullif(count(delay), 0) AS on_time_share, avg(delay) AS avg_delay
FROM (
    SELECT nombre_aerolinea, anio, count(*) FILTER (upper(rtrim(status, ' ')) <> 'CANCELLED') AS flown,
        max(delay_min) FILTER (upper(rtrim(status, ' ')) <> 'CANCELLED') AS delay
    FROM {{flights/labelled_facts}}
    WHERE COLUMNS('^(nombre_aerolinea|anio|departure_date|departure_time|flight_number|status)$') IS NOT NULL
    GROUP BY nombre_aerolinea, anio, departure_date, departure_time, flight_number
)
GROUP BY nombre_aerolinea, anio
