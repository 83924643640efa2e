WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, q AS (SELECT d.year, d.quarter, c.customer_key, count(DISTINCT c.date_key) AS n
          FROM cur c JOIN dim_date d ON c.date_key = d.date_key GROUP BY 1, 2, 3)
SELECT year, quarter, count(*) AS total_customers, count(*) FILTER (WHERE n > 1) AS repeat_customers,
       round(100.0 * count(*) FILTER (WHERE n > 1) / count(*), 2) AS repeat_purchase_rate_pct
FROM q GROUP BY year, quarter
