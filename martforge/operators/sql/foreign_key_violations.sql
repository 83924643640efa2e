WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
SELECT 'fk_fact_date' AS constraint_name, CAST(date_key AS BIGINT) AS key_value, count(*) AS row_count FROM cur
  WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL) GROUP BY date_key
UNION ALL SELECT 'fk_fact_customer', customer_key, count(*) FROM cur
  WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer WHERE customer_key IS NOT NULL) GROUP BY customer_key
UNION ALL SELECT 'fk_fact_product', product_key, count(*) FROM cur
  WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL) GROUP BY product_key
UNION ALL SELECT 'fk_fact_category', category_key, count(*) FROM cur
  WHERE category_key IS NOT NULL AND category_key NOT IN (SELECT category_key FROM dim_category WHERE category_key IS NOT NULL) GROUP BY category_key
UNION ALL SELECT 'fk_fact_payment', payment_key, count(*) FROM cur
  WHERE payment_key IS NOT NULL AND payment_key NOT IN (SELECT payment_key FROM dim_payment WHERE payment_key IS NOT NULL) GROUP BY payment_key
UNION ALL SELECT 'fk_fact_shipping', shipping_key, count(*) FROM cur
  WHERE shipping_key IS NOT NULL AND shipping_key NOT IN (SELECT shipping_key FROM dim_shipping WHERE shipping_key IS NOT NULL) GROUP BY shipping_key
