SELECT id_tiempo, concat(fecha, ' ', hora) AS instant FROM dim_tiempo
