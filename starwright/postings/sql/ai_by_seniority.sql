SELECT seniority, avg(ai_intensity) AS avg_ai_intensity
FROM {{postings/star_postings}}
WHERE seniority IS NOT NULL
GROUP BY ALL
