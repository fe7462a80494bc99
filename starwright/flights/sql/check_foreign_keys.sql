SELECT column_name, count(id_hecho) FILTER (id IS NULL) AS null_facts,
    count(id) FILTER (is_complete IS NULL) AS orphan_facts,
    count(DISTINCT id) FILTER (is_complete IS NULL) AS orphan_ids,
    count(is_complete) AS resolved_facts
FROM {{flights/roles}}
LEFT JOIN {{flights/fact_ids}} USING (column_name, table_name)
LEFT JOIN {{flights/stored_members}} USING (table_name, id)
GROUP BY column_name
