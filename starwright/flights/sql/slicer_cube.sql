SELECT nombre_aerolinea AS airline, destination, anio, mes, count(*) AS flights, sum(ticket_price_usd_est) AS revenue,
    avg(ticket_price_usd_est) AS avg_price, sum(delay_min) AS total_delay, avg(duration_min) AS avg_duration
FROM {{flights/labelled_facts}}
GROUP BY CUBE (nombre_aerolinea, destination, anio, mes)
HAVING (grouping(nombre_aerolinea) = 1 OR nombre_aerolinea IS NOT NULL)
    AND (grouping(destination) = 1 OR destination IS NOT NULL)
    AND (grouping(anio) = 1 OR anio IS NOT NULL)
    AND (grouping(mes) = 1 OR mes IS NOT NULL)
