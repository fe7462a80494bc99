SELECT * FROM {{flights/cleaned_tickets}} ANTI JOIN {{flights/load_rejects}} USING (row_id)
