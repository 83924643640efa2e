WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, b AS (SELECT customer_key, date_key, sum(net_amount) AS r FROM cur GROUP BY 1, 2)
SELECT coalesce(round(sum(r) / count(r), 2), 0) AS aov FROM b
