WITH facts AS {{flights/labelled_facts}}
SELECT airport_code,
    (SELECT count(*) FROM facts WHERE origin = airport_code) AS departures,
    (SELECT count(*) FROM facts WHERE destination = airport_code) AS arrivals,
    (SELECT count(DISTINCT destination) FROM facts WHERE origin = airport_code) AS destinations,
    (SELECT sum(ticket_price_usd_est) FROM facts WHERE destination = airport_code) AS inbound_revenue,
    (SELECT avg(delay_min) FROM facts WHERE origin = airport_code) AS outbound_avg_delay
FROM (SELECT DISTINCT airport_code FROM dim_aeropuerto WHERE airport_code IS NOT NULL)
