SELECT industry, avg(automation_risk) AS avg_automation_risk
FROM {{postings/star_postings}}
WHERE industry IS NOT NULL
GROUP BY ALL
