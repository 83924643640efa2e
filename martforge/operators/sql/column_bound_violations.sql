SELECT 'dim_date' AS table_name, 'month_name' AS column_name, count(*) FILTER (WHERE length(month_name) > 20) AS violations FROM dim_date
UNION ALL SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE length(customer_id) > 50) AS violations FROM dim_customer
UNION ALL SELECT 'dim_customer' AS table_name, 'gender' AS column_name, count(*) FILTER (WHERE length(gender) > 10) AS violations FROM dim_customer
UNION ALL SELECT 'dim_customer' AS table_name, 'age_group' AS column_name, count(*) FILTER (WHERE length(age_group) > 20) AS violations FROM dim_customer
UNION ALL SELECT 'dim_customer' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE length(city) > 100) AS violations FROM dim_customer
UNION ALL SELECT 'dim_customer' AS table_name, 'region' AS column_name, count(*) FILTER (WHERE length(region) > 100) AS violations FROM dim_customer
UNION ALL SELECT 'dim_customer' AS table_name, 'customer_segment' AS column_name, count(*) FILTER (WHERE length(customer_segment) > 50) AS violations FROM dim_customer
UNION ALL SELECT 'dim_product' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE length(product_id) > 50) AS violations FROM dim_product
UNION ALL SELECT 'dim_product' AS table_name, 'product_name' AS column_name, count(*) FILTER (WHERE length(product_name) > 255) AS violations FROM dim_product
UNION ALL SELECT 'dim_product' AS table_name, 'brand' AS column_name, count(*) FILTER (WHERE length(brand) > 100) AS violations FROM dim_product
UNION ALL SELECT 'dim_product' AS table_name, 'subcategory' AS column_name, count(*) FILTER (WHERE length(subcategory) > 100) AS violations FROM dim_product
UNION ALL SELECT 'dim_category' AS table_name, 'category_name' AS column_name, count(*) FILTER (WHERE length(category_name) > 100) AS violations FROM dim_category
UNION ALL SELECT 'dim_category' AS table_name, 'parent_category' AS column_name, count(*) FILTER (WHERE length(parent_category) > 100) AS violations FROM dim_category
UNION ALL SELECT 'dim_category' AS table_name, 'seasonal_flag' AS column_name, count(*) FILTER (WHERE length(seasonal_flag) > 1) AS violations FROM dim_category
UNION ALL SELECT 'dim_payment' AS table_name, 'payment_method' AS column_name, count(*) FILTER (WHERE length(payment_method) > 50) AS violations FROM dim_payment
UNION ALL SELECT 'dim_shipping' AS table_name, 'shipping_type' AS column_name, count(*) FILTER (WHERE length(shipping_type) > 50) AS violations FROM dim_shipping
UNION ALL SELECT 'fact_order_line', 'quantity', count(*) FILTER (WHERE abs(quantity) >= 10000000000) FROM fact_order_line
