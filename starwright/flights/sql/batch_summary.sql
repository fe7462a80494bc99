SELECT raw_flights.batch_no, count(*) AS source_rows, count(*) - count(fact.row_id) AS rejected,
    count(fact.row_id) AS facts, count(DISTINCT fact.passenger_id) AS passengers,
    count(DISTINCT fact.departure_datetime) AS departures, sum(fact.ticket_price_usd_est) AS revenue
FROM raw_flights LEFT JOIN {{flights/accepted_tickets}} fact ON fact.row_id = raw_flights.row_id
GROUP BY raw_flights.batch_no
