SELECT column_name, null_facts FROM {{flights/check_foreign_keys}}
