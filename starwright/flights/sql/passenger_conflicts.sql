SELECT passenger_id, sum(uses)::BIGINT AS tickets, count(*) AS variants, count(DISTINCT passenger_gender) AS genders,
    count(DISTINCT [age]) AS ages, count(DISTINCT passenger_nationality) AS nationalities, max(uses) AS top_tickets
FROM (
    SELECT passenger_id, passenger_gender, trunc(passenger_age)::INT AS age, passenger_nationality, count(*) AS uses
    FROM {{flights/cleaned_tickets}}
    WHERE passenger_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY passenger_id
HAVING count(*) > 1
