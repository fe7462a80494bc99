WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY received_at, row_id) AS place,
        row_number() OVER (PARTITION BY passenger_id, genero, edad, nacionalidad ORDER BY received_at, row_id)
            AS own_place
    FROM {{flights/passenger_sightings}}
)
SELECT passenger_id, row_number() OVER runs AS version_no, genero, edad, nacionalidad,
    min(received_at) AS valid_from, lead(min(received_at)) OVER runs AS valid_to, count(*) AS tickets
FROM islands
GROUP BY passenger_id, genero, edad, nacionalidad, place - own_place
WINDOW runs AS (PARTITION BY passenger_id ORDER BY min(place))
