WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
),
b AS (SELECT customer_key, date_key, count(*) AS n, sum(quantity) AS u, sum(net_amount) AS r FROM cur GROUP BY 1, 2)
SELECT n AS basket_lines, count(*) AS baskets, sum(u) AS units, sum(r) AS revenue,
       round(100.0 * count(*) / (SELECT count(*) FROM b), 2) AS basket_share_pct
FROM b GROUP BY n
