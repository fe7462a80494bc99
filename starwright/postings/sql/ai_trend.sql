WITH years AS (
    SELECT industry, year, count(*) AS jobs, avg(ai_mentioned::INT) AS ai_share,
        avg(reskilling_required::INT) AS reskilling_share, avg((displacement_risk = 'High')::INT) AS high_risk_share
    FROM {{postings/cleaned_postings}}
    WHERE industry IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
)
SELECT y.*, p.ai_share AS prior_ai_share
FROM years y LEFT JOIN years p ON p.industry = y.industry AND p.year = y.year - 1
