SELECT row_number() OVER (ORDER BY passenger_id) AS id_pasajero, *
FROM (
    SELECT passenger_id, genero, edad, nacionalidad
    FROM {{flights/passenger_sightings}}
    GROUP BY passenger_id, genero, edad, nacionalidad
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY count(*) DESC, genero, edad, nacionalidad) = 1
)
