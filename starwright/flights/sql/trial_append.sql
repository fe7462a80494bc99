WITH tickets AS {{flights/accepted_tickets}}, members AS {{flights/stored_members}}, added AS (
    SELECT table_name, count(DISTINCT natural_key) AS new_rows, count(natural_key) AS new_uses
    FROM {{flights/ticket_keys tickets}} ANTI JOIN members USING (table_name, natural_key)
    GROUP BY table_name
    UNION ALL SELECT 'fact_vuelos', count(*), 0 FROM tickets
), earlier AS (
    SELECT table_name, count(*) AS old_rows, max(id) AS last_id FROM members GROUP BY table_name
    UNION ALL SELECT 'fact_vuelos', count(*), max(id_hecho) FROM fact_vuelos
)
SELECT table_name, coalesce(old_rows, 0) AS rows_before, coalesce(new_rows, 0) AS rows_added,
    coalesce(last_id + rows_added, nullif(rows_added, 0)) AS max_id, coalesce(new_uses, 0) AS new_references
FROM {{flights/table_names}} LEFT JOIN earlier USING (table_name) LEFT JOIN added USING (table_name)
