SELECT row_id, column_name, readings.month_first, readings.day_first,
    strftime(readings.month_first, '%Y-%m-%d %H:%M:%S') AS iso_text
FROM (
    SELECT row_id, column_name, {{functions/timestamp_readings cell}} AS readings
    FROM raw_flights
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (departure_datetime, arrival_datetime, booking_datetime))
)
