SELECT *,
    (SELECT count(*) FROM fact_vuelos WHERE id_fecha_salida = id_tiempo) AS departures,
    (SELECT count(*) FROM fact_vuelos WHERE id_fecha_llegada = id_tiempo) AS arrivals,
    (SELECT count(*) FROM fact_vuelos WHERE id_fecha_reserva = id_tiempo) AS bookings
FROM dim_tiempo
