SELECT count(*) AS jobs, avg(salary) AS avg_salary, avg(ai_intensity) AS avg_ai_intensity,
    avg(automation_risk) AS avg_automation_risk
FROM {{postings/star_postings}}
