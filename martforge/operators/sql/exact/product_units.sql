WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
SELECT product_key, CAST(sum(quantity) AS DOUBLE) AS units FROM cur GROUP BY product_key
