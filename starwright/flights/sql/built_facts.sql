WITH dim_aerolinea AS {{flights/airline_dimension}},
    dim_pasajero AS {{flights/passenger_dimension}},
    dim_cabina AS {{flights/cabin_dimension}},
    dim_canal AS {{flights/channel_dimension}},
    dim_aeropuerto AS {{flights/airport_dimension}},
    dim_tiempo AS {{flights/time_dimension}}
SELECT row_number() OVER (ORDER BY row_id) AS id_hecho, ids.* EXCLUDE (row_id),
    flight_number, status, ticket_price_usd_est, duration_min, delay_min, bags_total, bags_checked
FROM {{flights/accepted_tickets}} JOIN {{flights/fact_lookup}} ids USING (row_id)
