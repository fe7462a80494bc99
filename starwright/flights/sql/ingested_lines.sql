WITH lines AS (
    SELECT file_name, line_text,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){1,24}') AS is_good
    FROM ticket_lines
    WHERE line_no <> 1 AND regexp_matches(line_text, '[^ \t]')
), records AS (
    SELECT file_name,
        CASE WHEN NOT is_good THEN line_text END AS bad_line,
        CASE WHEN is_good THEN list_transform(
            list_transform(
                regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
                lambda field: CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            ),
            lambda text: {{functions/null_if_marker text}}
        ) END AS f
    FROM lines
)
SELECT file_name, bad_line,
    f[1] AS airline_code, f[2] AS airline_name, f[3] AS flight_number, f[4] AS origin_airport,
    f[5] AS destination_airport, f[6] AS departure_datetime, f[7] AS arrival_datetime, f[8] AS booking_datetime,
    f[9] AS duration_min, f[10] AS delay_min, f[11] AS status, f[12] AS aircraft_type, f[13] AS cabin_class,
    f[14] AS seat, f[15] AS passenger_id, f[16] AS passenger_gender, f[17] AS passenger_age,
    f[18] AS passenger_nationality, f[19] AS sales_channel, f[20] AS payment_method, f[21] AS ticket_price,
    f[22] AS ticket_price_usd_est, f[23] AS bags_total, f[24] AS bags_checked
FROM records
