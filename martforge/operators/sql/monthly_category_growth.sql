WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, m AS (SELECT k.category_name, d.year, d.month, sum(c.net_amount) AS curr_rev
          FROM cur c JOIN dim_date d ON c.date_key = d.date_key JOIN dim_category k ON c.category_key = k.category_key GROUP BY 1, 2, 3),
g AS (SELECT *, lag(curr_rev) OVER (PARTITION BY category_name ORDER BY year, month) AS prev_rev FROM m)
SELECT category_name, year, month, curr_rev, prev_rev,
       CASE WHEN prev_rev <> 0 THEN round(100 * (curr_rev - prev_rev) / prev_rev, 2) END AS mom_growth_pct
FROM g
