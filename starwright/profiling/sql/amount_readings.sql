WITH amounts AS (
    SELECT column_name, raw_value, count(*) AS cells
    FROM (
        SELECT column_name, raw_value
        FROM raw_flights UNPIVOT (raw_value FOR column_name IN (ticket_price, ticket_price_usd_est))
        UNION ALL SELECT 'gasto_q', gasto_q FROM raw_customers WHERE gasto_q IS NOT NULL
    )
    GROUP BY ALL
)
SELECT column_name, raw_value, cells,
    CASE
        WHEN {{functions/null_if_missing raw_value}} IS NULL THEN 'missing'
        WHEN amount IS NULL THEN 'malformed'
        ELSE 'valid'
    END AS outcome,
    amount
FROM (SELECT *, {{functions/parse_number raw_value}} AS amount FROM amounts)
