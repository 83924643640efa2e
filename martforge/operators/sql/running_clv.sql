WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, u AS (SELECT c.*, d.full_date, k.customer_id FROM cur c
          JOIN dim_date d ON c.date_key = d.date_key JOIN dim_customer k ON c.customer_key = k.customer_key)
SELECT order_line_key, customer_id, full_date, net_amount AS transaction_amount,
       sum(net_amount) OVER (PARTITION BY customer_key ORDER BY full_date
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS current_lifetime_value
FROM u
