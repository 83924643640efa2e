WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
SELECT p.product_key, coalesce(max(c.category_key), 0) AS category_key
FROM (SELECT DISTINCT product_key FROM dim_product WHERE product_key = 11) p
LEFT JOIN cur c ON c.product_key = p.product_key GROUP BY p.product_key
