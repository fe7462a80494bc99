CASE WHEN lower($value) IN ('true', 'yes', '1') THEN true WHEN lower($value) IN ('false', 'no', '0') THEN false END
