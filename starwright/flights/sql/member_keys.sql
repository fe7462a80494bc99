SELECT table_name, id AS member_id,
    CASE table_name WHEN 'dim_tiempo' THEN concat(natural_key[1], ' ', natural_key[2]) ELSE natural_key[1] END AS key_1,
    CASE WHEN table_name <> 'dim_tiempo' THEN natural_key[2] END AS key_2,
    natural_key[3] AS key_3
FROM {{flights/stored_members}}
