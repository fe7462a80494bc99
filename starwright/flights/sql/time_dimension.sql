SELECT row_number() OVER (ORDER BY instant) AS id_tiempo, instant::DATE AS fecha, year(instant)::INT AS anio,
    quarter(instant)::INT AS trimestre, month(instant)::INT AS mes, day(instant)::INT AS dia,
    strftime(instant, '%H:%M:%S') AS hora
FROM (
    SELECT DISTINCT unnest([departure_datetime, arrival_datetime, booking_datetime]) AS instant
    FROM {{flights/accepted_tickets}}
)
WHERE instant IS NOT NULL
