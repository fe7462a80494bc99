SELECT passenger_id, count(*) AS tickets, (sum(count(*)) OVER ())::BIGINT AS total_tickets
FROM raw_flights
WHERE {{functions/null_if_missing passenger_id}} IS NOT NULL
GROUP BY passenger_id
QUALIFY tickets >= 0.0015::DOUBLE * total_tickets
