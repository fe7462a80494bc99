-- One row for each of the given tickets and each role, with the natural key if it is complete.
SELECT row_id, ticket_price_usd_est, column_name, table_name,
    CASE WHEN list_count(parts) = len(parts) THEN parts END AS natural_key
FROM (
    SELECT row_id, ticket_price_usd_est,
        [airline_code] AS id_aerolinea,
        [passenger_id] AS id_pasajero,
        [cabin_class, aircraft_type, seat] AS id_cabina,
        [sales_channel, payment_method] AS id_canal,
        [origin_airport] AS id_aeropuerto_origen,
        [destination_airport] AS id_aeropuerto_destino,
        string_split(departure_datetime::VARCHAR, ' ') AS id_fecha_salida,
        string_split(arrival_datetime::VARCHAR, ' ') AS id_fecha_llegada,
        string_split(booking_datetime::VARCHAR, ' ') AS id_fecha_reserva
    FROM $value
) UNPIVOT INCLUDE NULLS (parts FOR column_name IN (COLUMNS('^id_')))
JOIN {{flights/roles}} USING (column_name)
