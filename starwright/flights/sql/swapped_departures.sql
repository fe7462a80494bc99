SELECT row_id, month_first, day_first,
    list_max(list_filter([month_first, day_first], lambda reading: reading <= received_at)) AS likely_departure,
    coalesce(likely_departure = day_first, false) AS swapped
FROM (SELECT row_id, received_at, unnest({{functions/timestamp_readings departure_datetime}}) FROM raw_flights)
WHERE month_first <> day_first
