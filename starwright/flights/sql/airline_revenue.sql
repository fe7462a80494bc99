SELECT nombre_aerolinea, sum(ticket_price_usd_est) AS ingresos_totales_usd,
    avg(ticket_price_usd_est) AS precio_promedio_boleto_usd
FROM {{flights/labelled_facts}}
WHERE has_airline
GROUP BY ALL
ORDER BY round(ingresos_totales_usd, 2) DESC NULLS LAST, 1 NULLS FIRST
