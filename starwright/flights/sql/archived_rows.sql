WITH facts AS (
    SELECT fact_vuelos.*, coalesce(anio < 2024, false) AS is_old
    FROM fact_vuelos LEFT JOIN dim_tiempo ON id_tiempo = id_fecha_salida
), uses AS (
    SELECT 'dim_aerolinea' AS table_name, id_aerolinea AS id, is_old FROM facts
    UNION SELECT 'dim_pasajero', id_pasajero, is_old FROM facts
    UNION SELECT 'dim_cabina', id_cabina, is_old FROM facts
    UNION SELECT 'dim_canal', id_canal, is_old FROM facts
    UNION SELECT 'dim_aeropuerto', unnest([id_aeropuerto_origen, id_aeropuerto_destino]), is_old FROM facts
    UNION SELECT 'dim_tiempo', unnest([id_fecha_salida, id_fecha_llegada, id_fecha_reserva]), is_old FROM facts
)
SELECT table_name, id AS stored_id, coalesce(bool_or(NOT is_old), false) AS in_live,
    coalesce(bool_or(is_old), true) AS in_archive
FROM {{flights/stored_members}} LEFT JOIN uses USING (table_name, id)
GROUP BY table_name, id
UNION ALL SELECT 'fact_vuelos', id_hecho, NOT is_old, is_old FROM facts
