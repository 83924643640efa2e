WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, x AS (SELECT d.full_date, sum(c.net_amount) AS r FROM cur c JOIN dim_date d ON c.date_key = d.date_key GROUP BY 1)
SELECT full_date, r AS daily_revenue, sum(r) OVER (ORDER BY full_date) AS cumulative_revenue,
       avg(r) OVER (ORDER BY full_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3day
FROM x
