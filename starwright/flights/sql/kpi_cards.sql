-- All measures over the facts that meet the given condition.
SELECT count(*) AS flights, sum(ticket_price_usd_est) AS revenue, avg(ticket_price_usd_est) AS avg_price,
    sum(delay_min) AS total_delay, avg(duration_min) AS avg_duration
FROM {{flights/slicer_tests}}
WHERE $value
