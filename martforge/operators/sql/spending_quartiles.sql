WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, s AS (SELECT customer_key, sum(net_amount) AS total_spent FROM cur GROUP BY 1)
SELECT customer_key, total_spent,
       ntile(4) OVER (ORDER BY total_spent DESC NULLS LAST, customer_key) AS spending_quartile
FROM s
