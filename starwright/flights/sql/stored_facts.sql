FROM fact_vuelos
