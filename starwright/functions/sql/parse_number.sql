list_transform(
    [replace({{functions/strip $value}}, ',', '.')],
    lambda dotted: CASE
        WHEN regexp_full_match(dotted, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(dotted AS DOUBLE))
        THEN try_cast(dotted AS DOUBLE)
    END
)[1]
