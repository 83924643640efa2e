WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
SELECT customer_key, round(sum(net_amount), 2) AS clv, count(DISTINCT date_key) AS total_orders
FROM cur GROUP BY customer_key
