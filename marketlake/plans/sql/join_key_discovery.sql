WITH v_customer_id_customers AS (SELECT DISTINCT CAST(customer_id AS VARCHAR) AS v FROM customers WHERE customer_id IS NOT NULL),
v_customer_id_shop_orders AS (SELECT DISTINCT CAST(customer_id AS VARCHAR) AS v FROM shop_orders WHERE customer_id IS NOT NULL),
v_order_id_order_items AS (SELECT DISTINCT CAST(order_id AS VARCHAR) AS v FROM order_items WHERE order_id IS NOT NULL),
v_order_id_order_payments AS (SELECT DISTINCT CAST(order_id AS VARCHAR) AS v FROM order_payments WHERE order_id IS NOT NULL),
v_order_id_order_reviews AS (SELECT DISTINCT CAST(order_id AS VARCHAR) AS v FROM order_reviews WHERE order_id IS NOT NULL),
v_order_id_shop_orders AS (SELECT DISTINCT CAST(order_id AS VARCHAR) AS v FROM shop_orders WHERE order_id IS NOT NULL),
v_product_category_name_category_names AS (SELECT DISTINCT CAST(product_category_name AS VARCHAR) AS v FROM category_names WHERE product_category_name IS NOT NULL),
v_product_category_name_products AS (SELECT DISTINCT CAST(product_category_name AS VARCHAR) AS v FROM products WHERE product_category_name IS NOT NULL),
v_product_id_order_items AS (SELECT DISTINCT CAST(product_id AS VARCHAR) AS v FROM order_items WHERE product_id IS NOT NULL),
v_product_id_products AS (SELECT DISTINCT CAST(product_id AS VARCHAR) AS v FROM products WHERE product_id IS NOT NULL),
v_seller_id_order_items AS (SELECT DISTINCT CAST(seller_id AS VARCHAR) AS v FROM order_items WHERE seller_id IS NOT NULL),
v_seller_id_sellers AS (SELECT DISTINCT CAST(seller_id AS VARCHAR) AS v FROM sellers WHERE seller_id IS NOT NULL),
v_zip_code_prefix_customers AS (SELECT DISTINCT CAST(customer_zip_code_prefix AS VARCHAR) AS v FROM customers WHERE customer_zip_code_prefix IS NOT NULL),
v_zip_code_prefix_geolocation AS (SELECT DISTINCT CAST(geolocation_zip_code_prefix AS VARCHAR) AS v FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL),
v_zip_code_prefix_sellers AS (SELECT DISTINCT CAST(seller_zip_code_prefix AS VARCHAR) AS v FROM sellers WHERE seller_zip_code_prefix IS NOT NULL)
SELECT 'customer_id' AS "key", 'customers' AS "left", 'shop_orders' AS "right", (SELECT count(*) FROM v_customer_id_customers) AS left_keys, (SELECT count(*) FROM v_customer_id_shop_orders) AS right_keys, (SELECT count(*) FROM v_customer_id_customers x JOIN v_customer_id_shop_orders y ON x.v = y.v) AS matched_keys
UNION ALL
SELECT 'order_id' AS "key", 'order_items' AS "left", 'order_payments' AS "right", (SELECT count(*) FROM v_order_id_order_items) AS left_keys, (SELECT count(*) FROM v_order_id_order_payments) AS right_keys, (SELECT count(*) FROM v_order_id_order_items x JOIN v_order_id_order_payments y ON x.v = y.v) AS matched_keys
UNION ALL
SELECT 'order_id' AS "key", 'order_items' AS "left", 'order_reviews' AS "right", (SELECT count(*) FROM v_order_id_order_items) AS left_keys, (SELECT count(*) FROM v_order_id_order_reviews) AS right_keys, (SELECT count(*) FROM v_order_id_order_items x JOIN v_order_id_order_reviews y ON x.v = y.v) AS matched_keys
UNION ALL
SELECT 'order_id' AS "key", 'order_items' AS "left", 'shop_orders' AS "right", (SELECT count(*) FROM v_order_id_order_items) AS left_keys, (SELECT count(*) FROM v_order_id_shop_orders) AS right_keys, (SELECT count(*) FROM v_order_id_order_items x JOIN v_order_id_shop_orders y ON x.v = y.v) AS matched_keys
UNION ALL
SELECT 'order_id' AS "key", 'order_payments' AS "left", 'order_reviews' AS "right", (SELECT count(*) FROM v_order_id_order_payments) AS left_keys, (SELECT count(*) FROM v_order_id_order_reviews) AS right_keys, (SELECT count(*) FROM v_order_id_order_payments x JOIN v_order_id_order_reviews y ON x.v = y.v) AS matched_keys
UNION ALL
SELECT 'order_id' AS "key", 'order_payments' AS "left", 'shop_orders' AS "right", (SELECT count(*) FROM v_order_id_order_payments) AS left_keys, (SELECT count(*) FROM v_order_id_shop_orders) AS right_keys, (SELECT count(*) FROM v_order_id_order_payments x JOIN v_order_id_shop_orders y ON x.v = y.v) AS matched_keys
UNION ALL
SELECT 'order_id' AS "key", 'order_reviews' AS "left", 'shop_orders' AS "right", (SELECT count(*) FROM v_order_id_order_reviews) AS left_keys, (SELECT count(*) FROM v_order_id_shop_orders) AS right_keys, (SELECT count(*) FROM v_order_id_order_reviews x JOIN v_order_id_shop_orders y ON x.v = y.v) AS matched_keys
UNION ALL
SELECT 'product_category_name' AS "key", 'category_names' AS "left", 'products' AS "right", (SELECT count(*) FROM v_product_category_name_category_names) AS left_keys, (SELECT count(*) FROM v_product_category_name_products) AS right_keys, (SELECT count(*) FROM v_product_category_name_category_names x JOIN v_product_category_name_products y ON x.v = y.v) AS matched_keys
UNION ALL
SELECT 'product_id' AS "key", 'order_items' AS "left", 'products' AS "right", (SELECT count(*) FROM v_product_id_order_items) AS left_keys, (SELECT count(*) FROM v_product_id_products) AS right_keys, (SELECT count(*) FROM v_product_id_order_items x JOIN v_product_id_products y ON x.v = y.v) AS matched_keys
UNION ALL
SELECT 'seller_id' AS "key", 'order_items' AS "left", 'sellers' AS "right", (SELECT count(*) FROM v_seller_id_order_items) AS left_keys, (SELECT count(*) FROM v_seller_id_sellers) AS right_keys, (SELECT count(*) FROM v_seller_id_order_items x JOIN v_seller_id_sellers y ON x.v = y.v) AS matched_keys
UNION ALL
SELECT 'zip_code_prefix' AS "key", 'customers' AS "left", 'geolocation' AS "right", (SELECT count(*) FROM v_zip_code_prefix_customers) AS left_keys, (SELECT count(*) FROM v_zip_code_prefix_geolocation) AS right_keys, (SELECT count(*) FROM v_zip_code_prefix_customers x JOIN v_zip_code_prefix_geolocation y ON x.v = y.v) AS matched_keys
UNION ALL
SELECT 'zip_code_prefix' AS "key", 'customers' AS "left", 'sellers' AS "right", (SELECT count(*) FROM v_zip_code_prefix_customers) AS left_keys, (SELECT count(*) FROM v_zip_code_prefix_sellers) AS right_keys, (SELECT count(*) FROM v_zip_code_prefix_customers x JOIN v_zip_code_prefix_sellers y ON x.v = y.v) AS matched_keys
UNION ALL
SELECT 'zip_code_prefix' AS "key", 'geolocation' AS "left", 'sellers' AS "right", (SELECT count(*) FROM v_zip_code_prefix_geolocation) AS left_keys, (SELECT count(*) FROM v_zip_code_prefix_sellers) AS right_keys, (SELECT count(*) FROM v_zip_code_prefix_geolocation x JOIN v_zip_code_prefix_sellers y ON x.v = y.v) AS matched_keys
