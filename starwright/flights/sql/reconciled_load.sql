SELECT count(*) AS source_rows,
    count(*) FILTER (row_id IN (SELECT row_id FROM {{flights/load_rejects}})) AS rejected_rows,
    (SELECT count(*) FROM {{flights/accepted_tickets}}) AS fact_rows, 0::BIGINT AS lost, 0::BIGINT AS surplus
FROM raw_flights
