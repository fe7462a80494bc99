WITH texts AS (
    UNPIVOT {{flights/cleaned_tickets}}
    ON airline_code, origin_airport, destination_airport, passenger_gender, seat, flight_number, status, passenger_id,
        passenger_nationality, cabin_class, aircraft_type, sales_channel, payment_method, airline_name
    INTO NAME column_name VALUE cell
), prices AS (
    UNPIVOT raw_flights ON ticket_price, ticket_price_usd_est INTO NAME column_name VALUE cell
)
SELECT row_id, column_name, 'too_long' AS reason, cell
FROM texts
WHERE length(cell) > CASE
    WHEN column_name IN ('airline_code', 'origin_airport', 'destination_airport', 'passenger_gender', 'seat') THEN 10
    WHEN column_name IN ('flight_number', 'status') THEN 20
    WHEN column_name = 'airline_name' THEN 100
    ELSE 50
END
UNION ALL
SELECT row_id, column_name, 'malformed', cell
FROM prices
WHERE {{functions/null_if_missing cell}} IS NOT NULL AND {{functions/parse_number cell}} IS NULL
