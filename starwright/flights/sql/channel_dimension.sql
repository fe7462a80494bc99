SELECT row_number() OVER (ORDER BY canal_venta, metodo_pago) AS id_canal, *
FROM (SELECT DISTINCT sales_channel AS canal_venta, payment_method AS metodo_pago FROM {{flights/accepted_tickets}})
WHERE metodo_pago IS NOT NULL
