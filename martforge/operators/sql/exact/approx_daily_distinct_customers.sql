WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
SELECT date_key, count(DISTINCT customer_key) AS customers FROM cur GROUP BY date_key
