SELECT 'dim_date' AS table_name, 'date_key' AS column_name, count(*) FILTER (WHERE date_key IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'full_date' AS column_name, count(*) FILTER (WHERE full_date IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_customer' AS table_name, 'customer_key' AS column_name, count(*) FILTER (WHERE customer_key IS NULL) AS violations FROM dim_customer
UNION ALL SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL OR customer_id = '') AS violations FROM dim_customer
UNION ALL SELECT 'dim_product' AS table_name, 'product_key' AS column_name, count(*) FILTER (WHERE product_key IS NULL) AS violations FROM dim_product
UNION ALL SELECT 'dim_product' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL OR product_id = '') AS violations FROM dim_product
UNION ALL SELECT 'dim_category' AS table_name, 'category_key' AS column_name, count(*) FILTER (WHERE category_key IS NULL) AS violations FROM dim_category
UNION ALL SELECT 'dim_category' AS table_name, 'category_name' AS column_name, count(*) FILTER (WHERE category_name IS NULL OR category_name = '') AS violations FROM dim_category
UNION ALL SELECT 'dim_payment' AS table_name, 'payment_key' AS column_name, count(*) FILTER (WHERE payment_key IS NULL) AS violations FROM dim_payment
UNION ALL SELECT 'dim_payment' AS table_name, 'payment_method' AS column_name, count(*) FILTER (WHERE payment_method IS NULL OR payment_method = '') AS violations FROM dim_payment
UNION ALL SELECT 'dim_shipping' AS table_name, 'shipping_key' AS column_name, count(*) FILTER (WHERE shipping_key IS NULL) AS violations FROM dim_shipping
UNION ALL SELECT 'dim_shipping' AS table_name, 'shipping_type' AS column_name, count(*) FILTER (WHERE shipping_type IS NULL OR shipping_type = '') AS violations FROM dim_shipping
UNION ALL SELECT 'fact_order_line' AS table_name, 'order_line_key' AS column_name, count(*) FILTER (WHERE order_line_key IS NULL) AS violations FROM fact_order_line
UNION ALL SELECT 'fact_order_line' AS table_name, 'date_key' AS column_name, count(*) FILTER (WHERE date_key IS NULL) AS violations FROM fact_order_line
UNION ALL SELECT 'fact_order_line' AS table_name, 'customer_key' AS column_name, count(*) FILTER (WHERE customer_key IS NULL) AS violations FROM fact_order_line
UNION ALL SELECT 'fact_order_line' AS table_name, 'product_key' AS column_name, count(*) FILTER (WHERE product_key IS NULL) AS violations FROM fact_order_line
UNION ALL SELECT 'fact_order_line' AS table_name, 'category_key' AS column_name, count(*) FILTER (WHERE category_key IS NULL) AS violations FROM fact_order_line
UNION ALL SELECT 'fact_order_line' AS table_name, 'payment_key' AS column_name, count(*) FILTER (WHERE payment_key IS NULL) AS violations FROM fact_order_line
UNION ALL SELECT 'fact_order_line' AS table_name, 'shipping_key' AS column_name, count(*) FILTER (WHERE shipping_key IS NULL) AS violations FROM fact_order_line
UNION ALL SELECT 'fact_order_line' AS table_name, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) AS violations FROM fact_order_line
