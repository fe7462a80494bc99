SELECT report, place::INT AS place, label, origen, destino, total, revenue, avg_price
FROM (
    SELECT 'table_row_counts' AS report, row_number() OVER (ORDER BY total DESC, label) AS place, *
    FROM {{flights/table_row_counts}} own (label, total)
    UNION ALL BY NAME
    SELECT 'fact_count' AS report, 1 AS place, * FROM {{flights/fact_count}} own (total)
    UNION ALL BY NAME
    SELECT 'flights_by_status' AS report, row_number() OVER (ORDER BY total DESC, label NULLS FIRST) AS place, *
    FROM {{flights/flights_by_status}} own (label, total)
    UNION ALL BY NAME
    SELECT 'top_destinations' AS report, row_number() OVER (ORDER BY total DESC, label NULLS FIRST) AS place, *
    FROM {{flights/top_destinations}} own (label, total)
    UNION ALL BY NAME
    SELECT 'flights_by_gender' AS report, row_number() OVER (ORDER BY total DESC, label NULLS FIRST) AS place, *
    FROM {{flights/flights_by_gender}} own (label, total)
    UNION ALL BY NAME
    SELECT 'airline_revenue' AS report,
        row_number() OVER (ORDER BY round(revenue, 2) DESC, label NULLS FIRST) AS place, *
    FROM {{flights/airline_revenue}} own (label, revenue, avg_price)
    UNION ALL BY NAME
    SELECT 'top_routes_per_airline' AS report, row_number() OVER (ORDER BY label NULLS FIRST, ranking) AS place, *
    FROM {{flights/top_routes_per_airline}} own (label, origen, destino, revenue, total, ranking)
)
