WITH tickets AS {{flights/accepted_tickets}}, instants AS (
    SELECT DISTINCT unnest([departure_datetime, arrival_datetime, booking_datetime]) AS instant FROM tickets
), repairs AS (SELECT row_id, likely_departure FROM {{flights/swapped_departures}} WHERE swapped)
SELECT row_number() OVER (ORDER BY row_id) AS id_hecho, row_id, ticket_price_usd_est,
    coalesce(likely_departure, departure_datetime) AS departure, arrival_datetime AS arrival,
    booking_datetime AS booking, departure IS DISTINCT FROM departure_datetime AS corrected,
    likely_departure IS NOT NULL AND instant IS NULL AS new_member
FROM tickets LEFT JOIN repairs USING (row_id) LEFT JOIN instants ON instant = likely_departure
