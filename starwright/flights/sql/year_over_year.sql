WITH months AS (
    SELECT nombre_aerolinea, anio, mes, count(*) AS flights, sum(ticket_price_usd_est) AS revenue
    FROM {{flights/labelled_facts}}
    WHERE nombre_aerolinea IS NOT NULL AND anio IS NOT NULL AND mes IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, p.flights AS prior_flights, p.revenue AS prior_revenue, m.flights / p.flights AS flights_ratio,
    sum(m.revenue) OVER (PARTITION BY m.nombre_aerolinea, m.anio ORDER BY m.mes) AS ytd_revenue
FROM months m LEFT JOIN months p ON p.nombre_aerolinea = m.nombre_aerolinea AND p.mes = m.mes AND p.anio = m.anio - 1
