WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
SELECT customer_key, date_key, sum(net_amount) AS order_revenue
FROM cur GROUP BY customer_key, date_key
