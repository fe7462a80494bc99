SELECT canal_venta, metodo_pago, floor((departure_date - booking_date) / 7)::INT AS lead_weeks, count(*) AS flights,
    avg(ticket_price_usd_est) AS avg_price,
    sum(bags_total)::BIGINT AS bags_total, sum(bags_checked)::BIGINT AS bags_checked
FROM {{flights/labelled_facts}}
WHERE has_channel AND departure_date IS NOT NULL AND booking_date IS NOT NULL
GROUP BY ALL
