-- The standard spelling of the tidied column of that name.
coalesce(
    (
        SELECT min(canonical) FROM category_synonyms
        WHERE column_name = '$value' AND lower({{functions/tidy spelling}}) = lower($value)
    ),
    {{functions/title_case $value}}
)
