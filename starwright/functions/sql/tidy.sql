nullif(trim(regexp_replace(regexp_replace($value, '[\p{Cc}\p{Cf}]', '', 'g'), '\p{Z}+', ' ', 'g'), ' '), '')
