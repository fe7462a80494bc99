SELECT row_number() OVER (ORDER BY clase, aeronave, asiento) AS id_cabina, *
FROM (
    SELECT DISTINCT cabin_class AS clase, aircraft_type AS aeronave, seat AS asiento
    FROM {{flights/accepted_tickets}}
)
WHERE clase IS NOT NULL AND aeronave IS NOT NULL
