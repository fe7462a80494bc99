SELECT *, stripped = '' AS is_blank, upper(stripped) AS upper_text, lower(stripped) AS lower_text,
    {{functions/title_case stripped}} AS title_text
FROM (
    SELECT nombre AS raw_value, count(*) AS cells, {{functions/strip nombre}} AS stripped
    FROM raw_customers
    WHERE nombre IS NOT NULL
    GROUP BY nombre
)
