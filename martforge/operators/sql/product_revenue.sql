WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, p AS (SELECT product_key, min(product_name) AS product_name FROM dim_product GROUP BY 1)
SELECT k.category_name, p.product_name, sum(c.net_amount) AS total_revenue
FROM cur c JOIN p ON c.product_key = p.product_key JOIN dim_category k ON c.category_key = k.category_key
GROUP BY k.category_name, p.product_name
