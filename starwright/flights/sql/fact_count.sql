SELECT count(id_hecho) AS total_registros_cargados FROM fact_vuelos
