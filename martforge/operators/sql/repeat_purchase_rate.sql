WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, d AS (SELECT customer_key, count(DISTINCT date_key) AS n FROM cur GROUP BY 1)
SELECT count(*) AS total_customers,
       count(*) FILTER (WHERE n > 1) AS repeat_customers,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE n > 1) / count(*), 2) ELSE 0 END
         AS repeat_purchase_rate_pct
FROM d
