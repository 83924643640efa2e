WITH ids AS (
  SELECT DISTINCT upper(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) AS customer_id FROM dim_customer
)
SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS surrogate_key
FROM ids WHERE customer_id IS NOT NULL AND customer_id <> ''
