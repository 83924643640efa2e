WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
),
r AS (
  SELECT *, nullif(upper(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')), '') AS bid,
         coalesce(registration_date >= DATE '2023-01-01', false)
           OR customer_key IN (SELECT customer_key FROM cur WHERE date_key >= 20230101) AS active
  FROM dim_customer
),
p AS (
  SELECT *, CASE WHEN bid IS NULL THEN active ELSE bool_or(active) OVER (PARTITION BY bid) END AS kept FROM r
)
SELECT customer_key, CASE WHEN kept THEN customer_id ELSE 'ERASED-' || customer_key END AS customer_id,
       CASE WHEN kept THEN gender END AS gender, CASE WHEN kept THEN age_group END AS age_group,
       CASE WHEN kept THEN city END AS city, region,
       CASE WHEN kept THEN registration_date END AS registration_date, customer_segment
FROM p
