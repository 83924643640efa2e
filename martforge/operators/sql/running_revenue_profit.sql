WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, x AS (SELECT d.full_date, sum(c.net_amount) AS r, sum(c.profit_amount) AS p
          FROM cur c JOIN dim_date d ON c.date_key = d.date_key GROUP BY d.full_date)
SELECT full_date, r AS daily_revenue, sum(r) OVER (ORDER BY full_date) AS running_total_revenue,
       p AS daily_profit, sum(p) OVER (ORDER BY full_date) AS running_total_profit
FROM x
