WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, p AS (SELECT product_key, min(product_name) AS product_name FROM dim_product GROUP BY 1)
SELECT c.order_line_key, d.full_date, u.customer_id, p.product_name, k.category_name, c.net_amount, c.profit_amount
FROM cur c JOIN dim_date d ON c.date_key = d.date_key JOIN dim_customer u ON c.customer_key = u.customer_key
JOIN p ON c.product_key = p.product_key JOIN dim_category k ON c.category_key = k.category_key
