-- Every fact, and whether it passes each slicer of the opening selection.
SELECT *, nombre_aerolinea IN ('Aerovelmar', 'Brumaval Air') AS in_airlines,
    destination IN ('QAV', 'XEL', 'QOM') AS in_destinations, mes BETWEEN 3 AND 10 AS in_months, anio = 2024 AS in_year
FROM {{flights/labelled_facts}}
