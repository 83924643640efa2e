WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, a AS (SELECT customer_key, count(*) AS n FROM cur WHERE product_key = 11 GROUP BY 1)
SELECT c.product_key, sum(a.n) AS freq, max(c.date_key) AS last_bought_together
FROM cur c JOIN a ON c.customer_key = a.customer_key WHERE c.product_key <> 11 GROUP BY c.product_key
