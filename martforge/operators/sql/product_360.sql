WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, p AS (SELECT product_key, min(product_name) AS product_name FROM dim_product GROUP BY 1)
SELECT p.product_key, p.product_name, coalesce(max(c.category_key), 0) AS item_cat, coalesce(sum(c.net_amount), 0) AS total_revenue,
       coalesce(sum(c.quantity), 0) AS total_sold,
       least(coalesce(avg(CASE WHEN c.net_amount <> 0 THEN CAST(c.profit_amount AS DOUBLE) / CAST(c.net_amount AS DOUBLE) END), 0), 1) AS avg_margin,
       coalesce(max(c.date_key), 0) AS last_sold_date
FROM p LEFT JOIN cur c ON c.product_key = p.product_key GROUP BY p.product_key, p.product_name
