SELECT batch_no, rule, count(broken) AS tested, count(*) FILTER (broken) AS violations
FROM (
    SELECT batch_no,
        arrival_datetime < departure_datetime AS arrives_before_departure,
        booking_datetime > departure_datetime AS booked_after_departure,
        received_at < departure_datetime AS received_before_departure,
        origin_airport = destination_airport AS returns_to_origin,
        bags_checked > bags_total AS more_bags_checked_than_carried,
        passenger_age < 0 OR passenger_age > 120 AS impossible_age,
        ticket_price_usd_est <= 0 AS price_not_positive,
        duration_min < 0 AS negative_duration
    FROM {{flights/read_cells}}
) UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (batch_no))))
GROUP BY batch_no, rule
