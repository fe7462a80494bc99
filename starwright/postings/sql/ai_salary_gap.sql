SELECT industry, seniority, count(*) FILTER (ai_mentioned) AS ai_jobs, count(*) FILTER (NOT ai_mentioned) AS other_jobs,
    median(salary) FILTER (ai_mentioned) AS ai_median, median(salary) FILTER (NOT ai_mentioned) AS other_median,
    ai_median / other_median AS pay_ratio
FROM {{postings/cleaned_postings}}
WHERE industry IS NOT NULL AND seniority IS NOT NULL AND ai_mentioned IS NOT NULL AND salary > 0
GROUP BY industry, seniority
