WITH routed AS (FROM {{flights/labelled_facts}} WHERE has_airline AND has_origin AND has_destination)
FROM {{flights/best_routes routed}}
ORDER BY nombre_aerolinea NULLS FIRST, ranking_interno
