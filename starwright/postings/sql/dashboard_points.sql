SELECT 'jobs_by_year' AS visual, year::VARCHAR AS label, jobs::DOUBLE AS amount FROM {{postings/jobs_by_year}}
UNION ALL SELECT 'ai_by_seniority', * FROM {{postings/ai_by_seniority}}
UNION ALL SELECT 'risk_by_industry', * FROM {{postings/risk_by_industry}}
UNION ALL SELECT 'salary_by_industry', * FROM {{postings/salary_by_industry}}
UNION ALL SELECT 'jobs_by_region', * FROM {{postings/jobs_by_region}}
UNION ALL SELECT 'jobs_by_company_size', * FROM {{postings/jobs_by_company_size}}
UNION ALL SELECT 'card', * FROM {{postings/kpi_cards}} UNPIVOT INCLUDE NULLS (amount FOR label IN (COLUMNS(*)))
