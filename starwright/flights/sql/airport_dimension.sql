SELECT row_number() OVER (ORDER BY airport_code) AS id_aeropuerto, airport_code
FROM (SELECT DISTINCT unnest([origin_airport, destination_airport]) AS airport_code FROM {{flights/accepted_tickets}})
WHERE airport_code IS NOT NULL
