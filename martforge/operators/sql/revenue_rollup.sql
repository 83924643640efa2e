WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, l AS (SELECT d.year, d.quarter, d.month, c.net_amount, c.profit_amount FROM cur c JOIN dim_date d ON c.date_key = d.date_key)
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       year, quarter, month, sum(net_amount) AS revenue, sum(profit_amount) AS profit
FROM l GROUP BY ROLLUP (year, quarter, month)
