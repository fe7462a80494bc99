CASE WHEN $value = '' THEN '' ELSE array_to_string(
    list_transform(
        regexp_extract_all($value, '\p{L}+|\P{L}+'),
        lambda run: CASE WHEN regexp_matches(run, '^\p{L}') THEN upper(run[1]) || lower(run[2:]) ELSE run END
    ),
    ''
) END
