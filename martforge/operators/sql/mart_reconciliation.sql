WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, f AS (SELECT coalesce(sum(net_amount), 0) AS rev FROM cur)
SELECT m.mart_name, m.rev AS mart_revenue, f.rev AS fact_revenue, f.rev - m.rev AS difference
FROM (SELECT 'overall_kpis' AS mart_name, coalesce(sum(net_amount), 0) AS rev FROM cur
      UNION ALL SELECT 'customer_clv', coalesce(sum(net_amount), 0) FROM cur
      UNION ALL SELECT 'daily_kpis', coalesce(sum(net_amount), 0) FROM cur
      UNION ALL SELECT 'category_kpis', coalesce(sum(net_amount), 0) FROM cur
      UNION ALL SELECT 'monthly_growth', coalesce(sum(net_amount), 0) FROM cur) m, f
