SELECT job_id, industry,
    CASE WHEN has_location THEN country END AS country,
    CASE WHEN has_location THEN city END AS city,
    CASE WHEN has_location THEN region END AS region,
    job_title, seniority,
    CASE WHEN has_company THEN company END AS company,
    CASE WHEN has_company THEN company_size END AS company_size,
    year, salary, ai_intensity, automation_risk, reskilling_required
FROM (
    SELECT *, (country || city || region) IS NOT NULL AS has_location,
        (company || company_size) IS NOT NULL AS has_company
    FROM {{postings/cleaned_postings}}
)
