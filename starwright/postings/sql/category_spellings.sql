WITH spellings AS (
    SELECT column_name, raw_value, count(*) AS cells, {{functions/tidy raw_value}} AS tidied
    FROM raw_jobs UNPIVOT (raw_value FOR column_name IN (
        country, city, region, company, company_size, industry, job_title, seniority, displacement_risk
    ))
    GROUP BY column_name, raw_value
)
SELECT column_name, raw_value, cells,
    coalesce(
        (
            SELECT min(canonical) FROM category_synonyms listed
            WHERE listed.column_name = spellings.column_name AND lower({{functions/tidy spelling}}) = lower(tidied)
        ),
        {{functions/title_case tidied}}
    ) AS standard_value
FROM spellings
