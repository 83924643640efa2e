WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, p AS (SELECT product_key, min(product_name) AS product_name FROM dim_product GROUP BY 1),
pm AS (SELECT p.product_key, p.product_name, coalesce(max(c.category_key), 0) AS item_cat,
              least(coalesce(avg(CASE WHEN c.net_amount <> 0 THEN CAST(c.profit_amount AS DOUBLE) / CAST(c.net_amount AS DOUBLE) END), 0), 1) AS m,
              coalesce(sum(c.quantity), 0) AS sold, coalesce(max(c.date_key), 0) AS last_sold
       FROM p LEFT JOIN cur c ON c.product_key = p.product_key GROUP BY 1, 2),
tp AS (SELECT p.product_key, coalesce(max(c.category_key), 0) AS cat
       FROM (SELECT DISTINCT product_key FROM dim_product WHERE product_key = 11) p
       LEFT JOIN cur c ON c.product_key = p.product_key GROUP BY 1),
a AS (SELECT customer_key, count(*) AS n FROM cur WHERE product_key = 11 GROUP BY 1),
cs AS (SELECT c.product_key, sum(a.n) AS freq FROM cur c JOIN a ON c.customer_key = a.customer_key
       WHERE c.product_key <> 11 GROUP BY 1),
s AS (SELECT pm.product_key, pm.product_name,
       round(15 * coalesce(cs.freq, 0) + CASE WHEN pm.item_cat = tp.cat AND tp.cat <> 0 THEN 25 ELSE 0 END
             + 40 * pm.m + 0.2 * pm.sold + CASE WHEN pm.last_sold >= 20240201 THEN 10 ELSE 0 END, 2) AS recommendation_score
      FROM pm LEFT JOIN tp ON 1 = 1 LEFT JOIN cs ON pm.product_key = cs.product_key
      WHERE pm.product_key <> 11)
SELECT * FROM s ORDER BY recommendation_score DESC, product_key LIMIT 4
