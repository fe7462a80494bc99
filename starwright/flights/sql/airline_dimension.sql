SELECT row_number() OVER (ORDER BY airline_code) AS id_aerolinea, *
FROM (
    SELECT airline_code, airline_name AS nombre_aerolinea
    FROM {{flights/accepted_tickets}}
    WHERE airline_code IS NOT NULL
    GROUP BY airline_code, airline_name
    QUALIFY row_number() OVER (PARTITION BY airline_code ORDER BY count(*) DESC, airline_name) = 1
)
