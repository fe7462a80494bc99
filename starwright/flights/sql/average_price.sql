SELECT avg(ticket_price_usd_est) AS avg_price FROM fact_vuelos
