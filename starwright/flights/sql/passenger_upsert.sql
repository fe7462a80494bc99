WITH latest AS (
    FROM {{flights/passenger_sightings}}
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY received_at DESC, row_id DESC) = 1
)
SELECT *, 'unchanged' AS outcome FROM dim_pasajero ANTI JOIN latest USING (passenger_id)
UNION ALL
SELECT id_pasajero, passenger_id, l.genero, l.edad, l.nacionalidad,
    CASE WHEN (l.genero, l.edad, l.nacionalidad) IS DISTINCT FROM (d.genero, d.edad, d.nacionalidad)
        THEN 'updated' ELSE 'unchanged' END
FROM dim_pasajero d JOIN latest l USING (passenger_id)
UNION ALL
SELECT (SELECT coalesce(max(id_pasajero), 0) FROM dim_pasajero) + row_number() OVER (ORDER BY passenger_id),
    passenger_id, genero, edad, nacionalidad, 'inserted'
FROM latest ANTI JOIN dim_pasajero USING (passenger_id)
