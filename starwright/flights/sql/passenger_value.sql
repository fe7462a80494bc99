WITH facts AS (FROM {{flights/labelled_facts}} WHERE passenger_id IS NOT NULL), favourites AS (
    SELECT passenger_id, destination AS favourite_destination
    FROM facts
    WHERE destination IS NOT NULL
    GROUP BY passenger_id, destination
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY count(*) DESC, destination) = 1
), spend AS (
    SELECT passenger_id, count(*) AS flights, coalesce(sum(ticket_price_usd_est), 0) AS revenue,
        min(departure_date) AS first_flight, max(departure_date) AS last_flight
    FROM facts
    GROUP BY passenger_id
)
SELECT *, rank() OVER (ORDER BY round(revenue, 2) DESC) AS revenue_rank
FROM spend LEFT JOIN favourites USING (passenger_id)
