WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
SELECT order_line_key, customer_key, date_key,
       dense_rank() OVER (PARTITION BY customer_key ORDER BY date_key) AS purchase_sequence
FROM cur
