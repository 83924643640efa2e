SELECT 'dim_date' AS table_name, CAST(date_key AS BIGINT) AS key_value, count(*) AS row_count FROM dim_date GROUP BY date_key HAVING date_key IS NULL OR count(*) > 1
UNION ALL SELECT 'dim_customer', customer_key, count(*) FROM dim_customer GROUP BY customer_key HAVING customer_key IS NULL OR count(*) > 1
UNION ALL SELECT 'dim_product', product_key, count(*) FROM dim_product GROUP BY product_key HAVING product_key IS NULL OR count(*) > 1
UNION ALL SELECT 'dim_category', category_key, count(*) FROM dim_category GROUP BY category_key HAVING category_key IS NULL OR count(*) > 1
UNION ALL SELECT 'dim_payment', payment_key, count(*) FROM dim_payment GROUP BY payment_key HAVING payment_key IS NULL OR count(*) > 1
UNION ALL SELECT 'dim_shipping', shipping_key, count(*) FROM dim_shipping GROUP BY shipping_key HAVING shipping_key IS NULL OR count(*) > 1
UNION ALL SELECT 'fact_order_line', order_line_key, count(*) FROM fact_order_line GROUP BY order_line_key HAVING order_line_key IS NULL OR count(*) > 1
