SELECT region, count(*) AS jobs FROM {{postings/star_postings}} WHERE region IS NOT NULL GROUP BY ALL
