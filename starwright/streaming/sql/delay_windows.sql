SELECT destination_airport AS destination, departure_datetime::DATE - days_in::INT AS window_start, count(*) AS tickets,
    count(*) FILTER (delay_min > 0) AS delayed, sum(delay_min) AS total_delay, max(delay_min) AS max_delay
FROM (SELECT *, unnest(range(7)) AS days_in FROM {{flights/cleaned_tickets}})
WHERE destination_airport IS NOT NULL AND departure_datetime IS NOT NULL
GROUP BY ALL
