WITH RECURSIVE direct AS (
    SELECT DISTINCT nombre_aerolinea, origin, destination
    FROM {{flights/labelled_facts}}
    WHERE nombre_aerolinea IS NOT NULL AND origin <> destination AND upper(rtrim(status, ' ')) <> 'CANCELLED'
), reached (nombre_aerolinea, origin, destination, legs) USING KEY (nombre_aerolinea, origin, destination) AS (
    SELECT *, 1 FROM direct
    UNION ALL
    SELECT DISTINCT r.nombre_aerolinea, r.origin, d.destination, r.legs + 1
    FROM reached r
    JOIN direct d ON d.nombre_aerolinea = r.nombre_aerolinea AND d.origin = r.destination
    ANTI JOIN recurring.reached known
        ON known.nombre_aerolinea = r.nombre_aerolinea AND known.origin = r.origin AND known.destination = d.destination
)
FROM reached WHERE origin <> destination
