SELECT row_id, received_at, passenger_id,
    passenger_gender AS genero, trunc(passenger_age)::INT AS edad, passenger_nationality AS nacionalidad
FROM {{flights/accepted_tickets}}
WHERE passenger_id IS NOT NULL
