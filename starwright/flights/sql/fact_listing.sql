SELECT id_hecho, airline_code, nombre_aerolinea, passenger_id, genero, edad, nacionalidad, clase, aeronave, asiento,
    canal_venta, metodo_pago, origin, destination, anio AS departure_year, departure_date, departure_time,
    arrival_date, arrival_time, booking_date, booking_time,
    flight_number, status, ticket_price_usd_est, duration_min, delay_min, bags_total, bags_checked
FROM {{flights/labelled_facts}}
