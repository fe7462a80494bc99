SELECT company_size, count(*) AS jobs FROM {{postings/star_postings}} WHERE company_size IS NOT NULL GROUP BY ALL
