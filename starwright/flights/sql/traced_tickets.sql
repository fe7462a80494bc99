SELECT row_number() OVER (ORDER BY row_id) AS id_hecho, row_id, batch_no,
    airline_code, nombre_aerolinea, passenger_id, genero, edad, nacionalidad,
    CASE WHEN aircraft_type IS NOT NULL THEN cabin_class END AS clase,
    CASE WHEN clase IS NOT NULL THEN aircraft_type END AS aeronave,
    CASE WHEN clase IS NOT NULL THEN seat END AS asiento,
    CASE WHEN payment_method IS NOT NULL THEN sales_channel END AS canal_venta,
    payment_method AS metodo_pago, origin_airport AS origin, destination_airport AS destination,
    departure_datetime AS departure, arrival_datetime AS arrival, booking_datetime AS booking,
    flight_number, status, ticket_price_usd_est, duration_min, delay_min, bags_total, bags_checked
FROM {{flights/accepted_tickets}}
LEFT JOIN {{flights/airline_dimension}} USING (airline_code)
LEFT JOIN {{flights/passenger_dimension}} USING (passenger_id)
