SELECT job_id, sum(postings)::BIGINT AS row_count, sum(writings)::BIGINT AS raw_variants, count(*) AS clean_variants
FROM (
    SELECT * EXCLUDE (as_written), count(*) AS postings, count(DISTINCT as_written) AS writings
    FROM {{postings/postings_with_source}}
    GROUP BY ALL
)
WHERE job_id IS NOT NULL
GROUP BY job_id
HAVING row_count > 1
