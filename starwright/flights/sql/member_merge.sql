WITH survivors AS (
    SELECT table_name, id, min(id) OVER (PARTITION BY table_name, natural_key) AS survivor
    FROM {{flights/stored_members}}
    WHERE is_complete
), repointed AS (
    SELECT id_hecho, column_name, coalesce(survivor, held.id) AS id,
        (count(*) FILTER (survivor <> held.id) OVER (PARTITION BY id_hecho))::INT AS ids_changed
    FROM {{flights/fact_ids}} held LEFT JOIN survivors USING (table_name, id)
)
SELECT * EXCLUDE (ids_changed), ids_changed FROM {{flights/ids_by_role repointed}}
