WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, s AS (SELECT customer_key, round(sum(net_amount), 2) AS clv, count(DISTINCT date_key) AS total_orders
          FROM cur GROUP BY 1)
SELECT customer_key, clv, total_orders, 'Customer ' || CAST(customer_key AS VARCHAR) AS customer_label
FROM s ORDER BY clv DESC NULLS LAST, customer_key LIMIT 10
