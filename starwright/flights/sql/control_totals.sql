WITH stored_rows (table_name, id, texts, cells) AS (
    SELECT 'dim_aerolinea', id_aerolinea, [airline_code, nombre_aerolinea], [UNPACK(COLUMNS(*)::TEXT)]
    FROM dim_aerolinea
    UNION ALL
    SELECT 'dim_pasajero', id_pasajero, [passenger_id, genero, nacionalidad], [UNPACK(COLUMNS(*)::TEXT)]
    FROM dim_pasajero
    UNION ALL SELECT 'dim_cabina', id_cabina, [clase, aeronave, asiento], [UNPACK(COLUMNS(*)::TEXT)] FROM dim_cabina
    UNION ALL SELECT 'dim_canal', id_canal, [canal_venta, metodo_pago], [UNPACK(COLUMNS(*)::TEXT)] FROM dim_canal
    UNION ALL SELECT 'dim_aeropuerto', id_aeropuerto, [airport_code], [UNPACK(COLUMNS(*)::TEXT)] FROM dim_aeropuerto
    UNION ALL SELECT 'dim_tiempo', id_tiempo, [hora], [UNPACK(COLUMNS(*)::TEXT)] FROM dim_tiempo
    UNION ALL SELECT 'fact_vuelos', id_hecho, [flight_number, status], [UNPACK(COLUMNS(*)::TEXT)] FROM fact_vuelos
)
SELECT table_name, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
    coalesce(sum(length(array_to_string(texts, ''))), 0)::BIGINT AS text_length
FROM {{flights/table_names}} LEFT JOIN stored_rows USING (table_name)
GROUP BY table_name
