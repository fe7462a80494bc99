WITH mentions AS (
    SELECT DISTINCT row_id, received_at, unnest(['airline', 'passenger', 'airport', 'airport']) AS kind,
        unnest([airline_code, passenger_id, origin_airport, destination_airport]) AS natural_key
    FROM {{flights/cleaned_tickets}}
), known (kind, natural_key) AS (
    SELECT 'airline', airline_code FROM dim_aerolinea
    UNION SELECT 'passenger', passenger_id FROM dim_pasajero
    UNION SELECT 'airport', airport_code FROM dim_aeropuerto
)
SELECT kind, natural_key, count(*) AS tickets, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM mentions ANTI JOIN known USING (kind, natural_key)
WHERE natural_key IS NOT NULL
GROUP BY kind, natural_key
