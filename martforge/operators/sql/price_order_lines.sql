WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, r AS (SELECT * FROM price_rules QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY unit_price, category_key) = 1)
SELECT c.order_line_key, c.product_key, c.quantity, coalesce(r.category_key, 0) AS category_key,
       coalesce(r.unit_price, 100.00) AS unit_price, coalesce(r.unit_price, 100.00) * c.quantity AS gross_amount
FROM cur c LEFT JOIN r ON c.product_key = r.product_key
