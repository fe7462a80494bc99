WITH tickets AS {{flights/cleaned_tickets}}, matches AS (
    SELECT row_id, column_name, id
    FROM {{flights/ticket_keys tickets}} LEFT JOIN {{flights/stored_members}} USING (table_name, natural_key)
)
FROM {{flights/ids_by_role matches}}
