WITH kept AS (
    FROM {{flights/labelled_facts}}
    WHERE nombre_aerolinea IN ('Aerovelmar', 'Brumaval Air', 'Líneas Ñandiral')
        AND destination IN ('QAV', 'XEL', 'QOM', 'XUN', 'QIR', 'XAD') AND anio = 2024 AND mes BETWEEN 3 AND 10
)
(
    SELECT 'top_destinations' AS visual, destination AS label, count(*)::DOUBLE AS amount
    FROM kept GROUP BY destination ORDER BY amount DESC, label LIMIT 5
)
UNION ALL SELECT 'class_share', clase, count(*) / sum(count(*)) OVER () FROM kept WHERE has_cabin GROUP BY clase
UNION ALL SELECT 'gender_share', genero, count(*) / sum(count(*)) OVER () FROM kept WHERE has_passenger GROUP BY genero
UNION ALL SELECT 'airline_delay', nombre_aerolinea, sum(delay_min) FROM kept GROUP BY nombre_aerolinea
UNION ALL SELECT 'airline_revenue', nombre_aerolinea, sum(ticket_price_usd_est) FROM kept GROUP BY nombre_aerolinea
UNION ALL SELECT 'price_trend', printf('%02d', mes), avg(ticket_price_usd_est) FROM kept GROUP BY mes
UNION ALL SELECT 'card', 'flights', count(*) FROM kept
UNION ALL SELECT 'card', 'total_delay', sum(delay_min) FROM kept
UNION ALL SELECT 'card', 'avg_price', avg(ticket_price_usd_est) FROM kept
UNION ALL SELECT 'card', 'avg_duration', avg(duration_min) FROM kept
