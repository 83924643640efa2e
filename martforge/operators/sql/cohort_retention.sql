WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, m AS (SELECT DISTINCT c.customer_key, d.year * 12 + d.month - 1 AS ym FROM cur c JOIN dim_date d ON c.date_key = d.date_key),
f AS (SELECT customer_key, min(ym) AS cohort FROM m GROUP BY 1),
a AS (SELECT f.cohort, m.ym - f.cohort AS month_offset, count(*) AS active FROM m JOIN f USING (customer_key) GROUP BY 1, 2),
s AS (SELECT cohort, count(*) AS size FROM f GROUP BY 1)
SELECT CAST(a.cohort // 12 AS INTEGER) AS cohort_year, CAST(a.cohort % 12 + 1 AS INTEGER) AS cohort_month, CAST(month_offset AS INTEGER) AS month_offset,
       s.size AS cohort_size, a.active AS active_customers, round(100.0 * a.active / s.size, 2) AS retention_pct
FROM a JOIN s USING (cohort)
