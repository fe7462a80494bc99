CASE WHEN $value <> '' AND NOT {{functions/is_marker $value}} THEN $value END
