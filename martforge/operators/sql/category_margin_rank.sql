WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, g AS (SELECT k.category_name, sum(c.net_amount) AS r, sum(c.profit_amount) AS p
          FROM cur c JOIN dim_category k ON c.category_key = k.category_key GROUP BY 1),
m AS (SELECT *, CASE WHEN r <> 0 THEN CAST(p AS DOUBLE) / CAST(r AS DOUBLE) END AS ratio FROM g)
SELECT category_name, round(r, 2) AS total_revenue, round(p, 2) AS total_profit,
       round(100 * ratio, 2) AS profit_margin_pct,
       rank() OVER (ORDER BY ratio DESC NULLS LAST) AS margin_rank
FROM m
