WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
SELECT DISTINCT c.customer_key, d.full_date
FROM cur c JOIN dim_customer u ON c.customer_key = u.customer_key JOIN dim_date d ON c.date_key = d.date_key
