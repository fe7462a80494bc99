FROM {{customers/cleaned_customers}} ORDER BY ALL NULLS LAST LIMIT 5
