SELECT year, count(*) AS jobs FROM {{postings/star_postings}} WHERE year IS NOT NULL GROUP BY ALL
