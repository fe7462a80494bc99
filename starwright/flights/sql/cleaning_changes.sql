WITH raw AS (
    FROM raw_flights
    UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (row_id, batch_no, received_at))))
), typed AS (
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM {{flights/read_cells}})
    UNPIVOT INCLUDE NULLS (as_read FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
), filled AS (
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM {{flights/cleaned_tickets}})
    UNPIVOT INCLUDE NULLS (cleaned FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
), compared AS (
    SELECT *, {{functions/null_if_missing written}} IS NULL AS is_missing,
        NOT regexp_matches(column_name, '_datetime$|_min$|_age$|^ticket_price|^bags_') AS is_text
    FROM raw JOIN typed USING (row_id, column_name) JOIN filled USING (row_id, column_name)
)
SELECT column_name,
    count(*) FILTER (is_missing) AS missing,
    count(*) FILTER (NOT is_missing AND as_read IS NULL) AS unreadable,
    count(*) FILTER (as_read IS NULL AND cleaned IS NOT NULL) AS defaulted,
    count(*) FILTER (is_text AND NOT is_missing AND cleaned <> written) AS rewritten,
    count(row_id) FILTER (cleaned IS NULL) AS nulls_after
FROM (DESCRIBE raw_flights) LEFT JOIN compared USING (column_name)
WHERE column_type = 'VARCHAR'
GROUP BY column_name
