-- Tickets with their types and standard spellings, before any default is filled in.
WITH present AS (
    SELECT row_id, batch_no, received_at,
        {{functions/null_if_missing COLUMNS(* EXCLUDE (row_id, batch_no, received_at))}}
    FROM raw_flights
), typed AS (
    SELECT * REPLACE (
            {{functions/title_case airline_name}} AS airline_name,
            upper({{functions/strip origin_airport}}) AS origin_airport,
            upper({{functions/strip destination_airport}}) AS destination_airport,
            upper({{functions/strip passenger_gender}}) AS passenger_gender,
            {{functions/timestamp_readings departure_datetime}}.month_first AS departure_datetime,
            {{functions/timestamp_readings arrival_datetime}}.month_first AS arrival_datetime,
            {{functions/timestamp_readings booking_datetime}}.month_first AS booking_datetime,
            {{functions/parse_number duration_min}} AS duration_min,
            {{functions/parse_number delay_min}} AS delay_min,
            {{functions/parse_number passenger_age}} AS passenger_age,
            {{functions/parse_number ticket_price}} AS ticket_price,
            {{functions/parse_number ticket_price_usd_est}} AS ticket_price_usd_est,
            {{functions/parse_number bags_total}} AS bags_total,
            {{functions/parse_number bags_checked}} AS bags_checked
        ),
        present.ticket_price IS NOT NULL AS has_price,
        present.ticket_price_usd_est IS NOT NULL AS has_usd_price
    FROM present
)
SELECT * EXCLUDE (has_price, has_usd_price) REPLACE (
        CASE passenger_gender WHEN 'MASCULINO' THEN 'M' WHEN 'FEMENINO' THEN 'F' ELSE passenger_gender END
            AS passenger_gender,
        CASE WHEN abs(passenger_age) < 2147483648 THEN passenger_age END AS passenger_age,
        CASE WHEN abs(bags_total) < 2147483648 THEN trunc(bags_total)::INT END AS bags_total,
        CASE WHEN abs(bags_checked) < 2147483648 THEN trunc(bags_checked)::INT END AS bags_checked
    ),
    (has_price AND ticket_price IS NULL) OR (has_usd_price AND ticket_price_usd_est IS NULL) AS bad_price
FROM typed
