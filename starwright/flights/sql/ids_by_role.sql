-- Rows of column_name and id turned back into nine columns.
FROM $value PIVOT (min(id) FOR column_name IN (
    'id_aerolinea', 'id_pasajero', 'id_cabina', 'id_canal', 'id_aeropuerto_origen', 'id_aeropuerto_destino',
    'id_fecha_salida', 'id_fecha_llegada', 'id_fecha_reserva'
))
