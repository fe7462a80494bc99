SELECT departure_date AS fecha, nombre_aerolinea, count(*) AS flights, sum(ticket_price_usd_est) AS revenue,
    avg(ticket_price_usd_est) AS avg_price, sum(delay_min) AS total_delay
FROM {{flights/labelled_facts}}
GROUP BY ALL
