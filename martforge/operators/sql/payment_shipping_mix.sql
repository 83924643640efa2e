WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, t AS (SELECT sum(net_amount) AS total FROM cur)
SELECT y.payment_method, s.shipping_type, count(*) AS lines, sum(c.net_amount) AS revenue,
       CASE WHEN (SELECT total FROM t) <> 0 THEN round(100 * sum(c.net_amount) / (SELECT total FROM t), 2) END AS revenue_share_pct
FROM cur c LEFT JOIN dim_payment y ON c.payment_key = y.payment_key LEFT JOIN dim_shipping s ON c.shipping_key = s.shipping_key
GROUP BY y.payment_method, s.shipping_type
