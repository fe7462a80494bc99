SELECT CASE grouping(ciudad, categoria) WHEN 0 THEN 'category' WHEN 1 THEN 'city' ELSE 'all' END AS grain,
    ciudad, categoria, count(*) AS customers, count(*) FILTER (gasto_q > 0) AS buyers, sum(gasto_q) AS total_spend,
    avg(gasto_q) AS avg_spend, avg(gasto_q) FILTER (gasto_q > 0) AS avg_buyer_spend
FROM {{customers/cleaned_customers}}
GROUP BY ROLLUP (ciudad, categoria)
