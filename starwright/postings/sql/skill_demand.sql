WITH mentions AS (
    SELECT year, salary, postings,
        unnest(list_distinct(list_transform(string_split(ai_skills, ','), lambda s: lower({{functions/strip s}}))))
            AS skill
    FROM (SELECT *, count(*) OVER (PARTITION BY year) AS postings FROM {{postings/cleaned_postings}})
    WHERE year IS NOT NULL
)
SELECT year, skill, count(*) AS jobs, count(*) / postings AS share, avg(salary) AS avg_salary,
    (rank() OVER (PARTITION BY year ORDER BY count(*) DESC))::INT AS demand_rank
FROM mentions
WHERE skill <> ''
GROUP BY year, skill, postings
