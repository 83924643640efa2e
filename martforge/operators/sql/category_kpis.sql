WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
SELECT k.category_name, round(sum(c.net_amount), 2) AS total_revenue,
       round(sum(c.profit_amount), 2) AS total_profit,
       CASE WHEN sum(c.net_amount) <> 0 THEN round(100 * sum(c.profit_amount) / sum(c.net_amount), 2) END
         AS profit_margin_pct
FROM cur c LEFT JOIN dim_category k ON c.category_key = k.category_key GROUP BY k.category_name
