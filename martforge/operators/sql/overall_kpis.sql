WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, b AS (SELECT customer_key, date_key, sum(net_amount) AS r FROM cur GROUP BY 1, 2),
d AS (SELECT customer_key, count(DISTINCT date_key) AS n FROM cur GROUP BY 1),
t AS (SELECT coalesce(sum(net_amount), 0) AS rev, coalesce(sum(profit_amount), 0) AS prof FROM cur)
SELECT t.rev AS total_revenue, t.prof AS gross_profit,
       CASE WHEN t.rev > 0 THEN round(100 * t.prof / t.rev, 2) ELSE 0 END AS profit_margin_pct,
       (SELECT coalesce(round(sum(r) / count(r), 2), 0) FROM b) AS aov,
       (SELECT CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE n > 1) / count(*), 2) ELSE 0 END FROM d)
         AS repeat_purchase_rate_pct
FROM t
