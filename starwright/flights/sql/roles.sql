SELECT *
FROM (VALUES
    ('id_aerolinea', 'dim_aerolinea'), ('id_pasajero', 'dim_pasajero'), ('id_cabina', 'dim_cabina'),
    ('id_canal', 'dim_canal'), ('id_aeropuerto_origen', 'dim_aeropuerto'), ('id_aeropuerto_destino', 'dim_aeropuerto'),
    ('id_fecha_salida', 'dim_tiempo'), ('id_fecha_llegada', 'dim_tiempo'), ('id_fecha_reserva', 'dim_tiempo')
) roles (column_name, table_name)
