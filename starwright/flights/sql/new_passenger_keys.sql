SELECT passenger_id,
    (SELECT coalesce(max(id_pasajero), 0) FROM dim_pasajero) + row_number() OVER (ORDER BY passenger_id) AS id_pasajero
FROM (SELECT passenger_id FROM raw_flights EXCEPT SELECT passenger_id FROM dim_pasajero)
WHERE {{functions/null_if_missing passenger_id}} IS NOT NULL
