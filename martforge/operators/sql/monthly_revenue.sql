WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
SELECT d.year, d.month, d.month_name, sum(c.net_amount) AS curr_rev
FROM cur c LEFT JOIN dim_date d ON c.date_key = d.date_key GROUP BY d.year, d.month, d.month_name
