WITH dated AS (
    SELECT batch_no, received_at, {{functions/timestamp_readings departure_datetime}}.month_first AS departure
    FROM raw_flights
), cutoffs AS (
    SELECT batch_no, (
        SELECT max(departure) - INTERVAL 7 DAY FROM dated
        WHERE dated.batch_no < own.batch_no AND departure <= received_at
    ) AS cutoff
    FROM (SELECT DISTINCT batch_no FROM dated) own
)
SELECT batch_no, cutoff, count(*) FILTER (departure IS NULL) AS undated,
    count(*) FILTER (departure > received_at) AS future,
    count(*) FILTER (departure <= received_at AND departure < cutoff) AS late,
    count(*) - undated - future - late AS timely
FROM dated JOIN cutoffs USING (batch_no)
GROUP BY batch_no, cutoff
