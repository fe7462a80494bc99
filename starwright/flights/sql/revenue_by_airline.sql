SELECT nombre_aerolinea AS airline, ingresos_totales_usd AS revenue FROM {{flights/airline_revenue}}
