SELECT nombre_aerolinea, clase, count(*) AS flights,
    count(*) / sum(count(*)) OVER (PARTITION BY nombre_aerolinea) AS share, sum(ticket_price_usd_est) AS revenue
FROM {{flights/labelled_facts}}
WHERE has_airline AND has_cabin
GROUP BY nombre_aerolinea, clase
