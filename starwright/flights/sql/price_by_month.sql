SELECT anio, mes, avg(ticket_price_usd_est) AS avg_price
FROM {{flights/labelled_facts}}
WHERE has_departure
GROUP BY ALL
