-- The cleaned postings, each with its cells as written.
SELECT job_id,
    CASE WHEN as_number BETWEEN 1 AND 9999 AND as_number = floor(as_number) THEN as_number::INT END AS year,
    {{postings/standard_value country}} AS country,
    {{postings/standard_value city}} AS city,
    {{postings/standard_value region}} AS region,
    {{postings/standard_value company}} AS company,
    {{postings/standard_value company_size}} AS company_size,
    {{postings/standard_value industry}} AS industry,
    {{postings/standard_value job_title}} AS job_title,
    {{postings/standard_value seniority}} AS seniority,
    {{functions/parse_number salary}} AS salary,
    {{postings/parse_flag ai_mentioned}} AS ai_mentioned,
    ai_skills,
    {{functions/parse_number ai_intensity}} AS ai_intensity,
    {{functions/parse_number automation_risk}} AS automation_risk,
    {{postings/parse_flag reskilling_required}} AS reskilling_required,
    {{postings/standard_value displacement_risk}} AS displacement_risk,
    as_written
FROM (
    SELECT *, {{functions/parse_number posting_year}} AS as_number
    FROM (SELECT {{functions/tidy COLUMNS(*)}}, raw_jobs AS as_written FROM raw_jobs)
)
