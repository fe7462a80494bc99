SELECT airline_code, year(departure_datetime)::INT AS anio, month(departure_datetime)::INT AS mes, count(*) AS flights,
    sum(ticket_price_usd_est) AS revenue, avg(ticket_price_usd_est) AS avg_price, sum(delay_min) AS total_delay,
    avg(duration_min) AS avg_duration
FROM {{flights/cleaned_tickets}}
GROUP BY ALL
