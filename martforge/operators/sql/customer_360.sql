WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, pd AS (SELECT DISTINCT c.customer_key, d.full_date FROM cur c JOIN dim_customer u ON c.customer_key = u.customer_key
           JOIN dim_date d ON c.date_key = d.date_key),
gaps AS (SELECT customer_key, datediff('day', lag(full_date) OVER (PARTITION BY customer_key ORDER BY full_date), full_date) AS g FROM pd),
rh AS (SELECT customer_key, avg(g) AS avg_days_between FROM gaps GROUP BY 1),
s AS (SELECT customer_key, sum(net_amount) AS spent, round(sum(net_amount), 2) AS clv, count(DISTINCT date_key) AS total_orders,
             min(date_key) AS first_date_key, max(date_key) AS last_date_key FROM cur GROUP BY 1),
q AS (SELECT customer_key, ntile(4) OVER (ORDER BY spent DESC NULLS LAST, customer_key) AS spending_quartile FROM s)
SELECT s.customer_key, u.customer_id, s.clv, s.total_orders, s.first_date_key, s.last_date_key, rh.avg_days_between, q.spending_quartile
FROM s LEFT JOIN dim_customer u ON s.customer_key = u.customer_key LEFT JOIN rh ON s.customer_key = rh.customer_key
JOIN q ON s.customer_key = q.customer_key
