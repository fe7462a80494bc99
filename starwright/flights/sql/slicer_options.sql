WITH facts AS {{flights/slicer_tests}}
SELECT slicer, choice, count(*) FILTER (shown) AS flights, bool_or(selected) AS selected
FROM (
    SELECT 'airline' AS slicer, nombre_aerolinea AS choice, in_airlines AS selected,
        in_destinations AND in_months AND in_year AS shown
    FROM facts
    UNION ALL SELECT 'destination', destination, in_destinations, in_airlines AND in_months AND in_year FROM facts
    UNION ALL SELECT 'month', mes::VARCHAR, in_months, in_airlines AND in_destinations AND in_year FROM facts
    UNION ALL SELECT 'year', anio::VARCHAR, in_year, in_airlines AND in_destinations AND in_months FROM facts
)
WHERE choice IS NOT NULL
GROUP BY slicer, choice
