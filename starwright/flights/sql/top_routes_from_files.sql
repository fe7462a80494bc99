WITH raw_flights AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, 1 AS batch_no, NULL::TIMESTAMP AS received_at,
        * EXCLUDE (file_name, bad_line)
    FROM {{flights/ingested_lines}}
    WHERE bad_line IS NULL
), routed AS (
    FROM {{flights/traced_tickets}} WHERE airline_code IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
)
FROM {{flights/best_routes routed}}
