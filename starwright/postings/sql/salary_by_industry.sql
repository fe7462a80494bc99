SELECT industry, avg(salary) AS avg_salary FROM {{postings/star_postings}} WHERE industry IS NOT NULL GROUP BY ALL
