WITH cleaned AS {{flights/cleaned_tickets}}, matches AS (
    SELECT row_id, ticket_price_usd_est, column_name, count(*) AS copies
    FROM {{flights/ticket_keys cleaned}} LEFT JOIN {{flights/stored_members}} USING (table_name, natural_key)
    GROUP BY ALL
)
SELECT fanout, count(*) AS tickets, count(*) * fanout AS facts,
    sum(ticket_price_usd_est) AS revenue, sum(ticket_price_usd_est) * fanout AS inflated_revenue
FROM (SELECT row_id, ticket_price_usd_est, product(copies)::BIGINT AS fanout FROM matches GROUP BY ALL)
GROUP BY fanout
