WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
SELECT CAST(coalesce(sum(net_amount), 0) AS DECIMAL(25,2)) AS total_revenue,
       CAST(coalesce(sum(profit_amount), 0) AS DECIMAL(25,2)) AS total_profit
FROM cur
