WITH RECURSIVE customers AS (
    FROM {{customers/cleaned_customers}} WHERE {{functions/strip id_cliente}} <> ''
), links AS (
    SELECT DISTINCT a.id_cliente AS one, b.id_cliente AS other
    FROM customers a JOIN customers b USING (nombre, ciudad)
    WHERE nombre <> '' AND ciudad NOT IN ('', 'Desconocido')
), reached (id_cliente, member) AS (
    SELECT id_cliente, id_cliente FROM customers
    UNION
    SELECT id_cliente, other FROM reached JOIN links ON one = member
)
SELECT id_cliente, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY id_cliente
