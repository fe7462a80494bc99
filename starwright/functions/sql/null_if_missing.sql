CASE WHEN {{functions/strip $value}} <> '' AND NOT {{functions/is_marker $value}} THEN $value END
