-- Every fact with the values of all nine roles, and whether each role resolves.
SELECT f.*, airline.* EXCLUDE (id_aerolinea), passenger.* EXCLUDE (id_pasajero),
    cabin.* EXCLUDE (id_cabina), channel.* EXCLUDE (id_canal),
    source.airport_code AS origin, target.airport_code AS destination, departure.anio, departure.mes,
    departure.fecha AS departure_date, departure.hora AS departure_time,
    arrival.fecha AS arrival_date, arrival.hora AS arrival_time,
    booking.fecha AS booking_date, booking.hora AS booking_time,
    airline.id_aerolinea IS NOT NULL AS has_airline, passenger.id_pasajero IS NOT NULL AS has_passenger,
    cabin.id_cabina IS NOT NULL AS has_cabin, channel.id_canal IS NOT NULL AS has_channel,
    source.id_aeropuerto IS NOT NULL AS has_origin, target.id_aeropuerto IS NOT NULL AS has_destination,
    departure.id_tiempo IS NOT NULL AS has_departure
FROM fact_vuelos f
LEFT JOIN dim_aerolinea airline ON airline.id_aerolinea = f.id_aerolinea
LEFT JOIN dim_pasajero passenger ON passenger.id_pasajero = f.id_pasajero
LEFT JOIN dim_cabina cabin ON cabin.id_cabina = f.id_cabina
LEFT JOIN dim_canal channel ON channel.id_canal = f.id_canal
LEFT JOIN dim_aeropuerto source ON source.id_aeropuerto = f.id_aeropuerto_origen
LEFT JOIN dim_aeropuerto target ON target.id_aeropuerto = f.id_aeropuerto_destino
LEFT JOIN dim_tiempo departure ON departure.id_tiempo = f.id_fecha_salida
LEFT JOIN dim_tiempo arrival ON arrival.id_tiempo = f.id_fecha_llegada
LEFT JOIN dim_tiempo booking ON booking.id_tiempo = f.id_fecha_reserva
