WITH r AS (
  SELECT *, upper(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) AS bid FROM dim_customer
),
g AS (
  SELECT bid, min(customer_key) AS customer_key, count(*) AS source_rows, min(registration_date) AS registration_date
  FROM r WHERE bid IS NOT NULL AND bid <> '' GROUP BY bid
)
SELECT g.bid AS customer_id, g.customer_key, g.source_rows, g.registration_date, r.customer_segment, r.city
FROM g JOIN r ON r.customer_key = g.customer_key AND r.bid = g.bid
