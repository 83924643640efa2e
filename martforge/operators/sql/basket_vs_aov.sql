WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, b AS (SELECT customer_key, date_key, sum(net_amount) AS r FROM cur GROUP BY 1, 2),
m AS (SELECT sum(r) AS s, count(r) AS n FROM b)
SELECT customer_key, date_key, r AS order_revenue, round(s / n, 2) AS historical_aov,
       CASE WHEN r * n > s THEN 'Above Average' ELSE 'Below Average' END AS aov_performance
FROM b, m
