WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, pd AS (SELECT DISTINCT c.customer_key, d.full_date
           FROM cur c JOIN dim_customer u ON c.customer_key = u.customer_key JOIN dim_date d ON c.date_key = d.date_key)
SELECT customer_key, full_date,
       lag(full_date) OVER (PARTITION BY customer_key ORDER BY full_date) AS previous_purchase_date,
       datediff('day', lag(full_date) OVER (PARTITION BY customer_key ORDER BY full_date), full_date)
         AS days_since_last_purchase
FROM pd
