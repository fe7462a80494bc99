SELECT first_id, last_id, copies, ticket_price_usd_est * (copies - 1) AS surplus_revenue
FROM (
    SELECT * EXCLUDE (id_hecho), min(id_hecho) AS first_id, max(id_hecho) AS last_id, count(*) AS copies
    FROM fact_vuelos
    GROUP BY ALL
)
WHERE copies > 1
