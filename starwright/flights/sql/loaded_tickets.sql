SELECT * EXCLUDE (row_id, batch_no) FROM {{flights/traced_tickets}}
