WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
SELECT u.region, u.customer_segment, count(DISTINCT c.customer_key) AS customers, count(*) AS lines, sum(c.net_amount) AS revenue
FROM cur c LEFT JOIN dim_customer u ON c.customer_key = u.customer_key GROUP BY u.region, u.customer_segment
