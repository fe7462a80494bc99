-- Every stored dimension row, with its natural key as a list of texts.
SELECT *, list_count(natural_key) = len(natural_key) AS is_complete
FROM (
    SELECT 'dim_aerolinea' AS table_name, id_aerolinea AS id, [airline_code] AS natural_key FROM dim_aerolinea
    UNION ALL SELECT 'dim_pasajero', id_pasajero, [passenger_id] FROM dim_pasajero
    UNION ALL SELECT 'dim_cabina', id_cabina, [clase, aeronave, asiento] FROM dim_cabina
    UNION ALL SELECT 'dim_canal', id_canal, [canal_venta, metodo_pago] FROM dim_canal
    UNION ALL SELECT 'dim_aeropuerto', id_aeropuerto, [airport_code] FROM dim_aeropuerto
    UNION ALL SELECT 'dim_tiempo', id_tiempo, [fecha::VARCHAR, hora] FROM dim_tiempo
)
