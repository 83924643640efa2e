WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, m AS (SELECT d.year, d.month, d.month_name, sum(c.net_amount) AS curr_rev
          FROM cur c JOIN dim_date d ON c.date_key = d.date_key GROUP BY 1, 2, 3),
g AS (SELECT *, lag(curr_rev) OVER (ORDER BY year, month) AS prev_rev FROM m)
SELECT year, month, rtrim(month_name) || ' ' || CAST(year AS VARCHAR) AS period,
       CASE WHEN prev_rev <> 0 THEN round(100 * (curr_rev - prev_rev) / prev_rev, 2) END AS mom_growth_pct
FROM g
