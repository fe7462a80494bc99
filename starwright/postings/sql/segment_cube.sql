SELECT year, region, industry, seniority, count(*) AS jobs, avg(salary) AS avg_salary,
    avg(ai_intensity) AS avg_ai_intensity, avg(automation_risk) AS avg_automation_risk
FROM {{postings/star_postings}}
GROUP BY CUBE (year, region, industry, seniority)
HAVING (grouping(year) = 1 OR year IS NOT NULL) AND (grouping(region) = 1 OR region IS NOT NULL)
    AND (grouping(industry) = 1 OR industry IS NOT NULL) AND (grouping(seniority) = 1 OR seniority IS NOT NULL)
