WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
,
ok_date AS (SELECT date_key AS k FROM dim_date WHERE date_key IS NOT NULL AND full_date IS NOT NULL
            AND coalesce(length(month_name), 0) <= 20 AND date_key IN (SELECT date_key FROM dim_date GROUP BY 1 HAVING count(*) = 1)),
ok_cust AS (SELECT customer_key AS k FROM dim_customer WHERE customer_key IS NOT NULL AND trim(coalesce(customer_id, '')) <> ''
            AND coalesce(length(customer_id), 0) <= 50 AND coalesce(length(gender), 0) <= 10 AND coalesce(length(age_group), 0) <= 20
            AND coalesce(length(city), 0) <= 100 AND coalesce(length(region), 0) <= 100 AND coalesce(length(customer_segment), 0) <= 50
            AND customer_key IN (SELECT customer_key FROM dim_customer GROUP BY 1 HAVING count(*) = 1)),
ok_prod AS (SELECT product_key AS k FROM dim_product WHERE product_key IS NOT NULL AND trim(coalesce(product_id, '')) <> ''
            AND coalesce(length(product_id), 0) <= 50 AND coalesce(length(product_name), 0) <= 255 AND coalesce(length(brand), 0) <= 100
            AND coalesce(length(subcategory), 0) <= 100
            AND product_key IN (SELECT product_key FROM dim_product GROUP BY 1 HAVING count(*) = 1)),
ok_cat AS (SELECT category_key AS k FROM dim_category WHERE category_key IS NOT NULL AND trim(coalesce(category_name, '')) <> ''
            AND coalesce(length(category_name), 0) <= 100 AND coalesce(length(parent_category), 0) <= 100 AND coalesce(length(seasonal_flag), 0) <= 1
            AND category_key IN (SELECT category_key FROM dim_category GROUP BY 1 HAVING count(*) = 1)),
ok_pay AS (SELECT payment_key AS k FROM dim_payment WHERE payment_key IS NOT NULL AND trim(coalesce(payment_method, '')) <> ''
            AND coalesce(length(payment_method), 0) <= 50 AND payment_key IN (SELECT payment_key FROM dim_payment GROUP BY 1 HAVING count(*) = 1)),
ok_ship AS (SELECT shipping_key AS k FROM dim_shipping WHERE shipping_key IS NOT NULL AND trim(coalesce(shipping_type, '')) <> ''
            AND coalesce(length(shipping_type), 0) <= 50 AND shipping_key IN (SELECT shipping_key FROM dim_shipping GROUP BY 1 HAVING count(*) = 1)),
r AS (SELECT order_line_key,
        CASE WHEN date_key NOT IN (SELECT k FROM ok_date) OR date_key IS NULL THEN 'date_key'
             WHEN customer_key NOT IN (SELECT k FROM ok_cust) OR customer_key IS NULL THEN 'customer_key'
             WHEN product_key NOT IN (SELECT k FROM ok_prod) OR product_key IS NULL THEN 'product_key'
             WHEN category_key NOT IN (SELECT k FROM ok_cat) OR category_key IS NULL THEN 'category_key'
             WHEN payment_key NOT IN (SELECT k FROM ok_pay) OR payment_key IS NULL THEN 'payment_key'
             WHEN shipping_key NOT IN (SELECT k FROM ok_ship) OR shipping_key IS NULL THEN 'shipping_key' END AS reason,
        date_key, customer_key, product_key, category_key, payment_key, shipping_key FROM cur)
SELECT order_line_key, reason,
       CASE reason WHEN 'date_key' THEN CAST(date_key AS BIGINT) WHEN 'customer_key' THEN customer_key
                   WHEN 'product_key' THEN product_key WHEN 'category_key' THEN category_key
                   WHEN 'payment_key' THEN payment_key ELSE shipping_key END AS key_value
FROM r WHERE reason IS NOT NULL
