WITH stripped AS (
    SELECT id_cliente, gasto_q, fecha_registro, {{functions/strip COLUMNS('nombre|genero|ciudad|categoria')}}
    FROM {{customers/distinct_rows}}
)
SELECT id_cliente, {{functions/title_case nombre}} AS nombre, lower(genero) AS genero,
    round_even(coalesce({{functions/parse_number gasto_q}}, 0) * 100, 0) / 100 AS gasto_q,
    coalesce({{functions/title_case ciudad}}, 'Desconocido') AS ciudad,
    {{functions/timestamp_readings fecha_registro}}.day_first::DATE AS fecha_registro, lower(categoria) AS categoria
FROM stripped
WHERE id_cliente IS NOT NULL AND nombre IS NOT NULL AND genero IS NOT NULL
