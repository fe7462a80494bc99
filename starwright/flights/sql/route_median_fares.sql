SELECT origin, destination, count(*) AS tickets, median(ticket_price_usd_est) AS median_price
FROM {{flights/labelled_facts}}
WHERE isfinite(ticket_price_usd_est) AND origin IS NOT NULL AND destination IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT NULL, NULL, count(*), median(ticket_price_usd_est) FROM fact_vuelos WHERE isfinite(ticket_price_usd_est)
