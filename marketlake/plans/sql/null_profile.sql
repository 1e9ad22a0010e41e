SELECT * FROM (
SELECT 'shop_orders' AS "table", 'order_id' AS "column", count(*) FILTER (WHERE order_id IS NULL) AS n_null FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS "table", 'customer_id' AS "column", count(*) FILTER (WHERE customer_id IS NULL) AS n_null FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS "table", 'order_status' AS "column", count(*) FILTER (WHERE order_status IS NULL) AS n_null FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS "table", 'order_purchase_timestamp' AS "column", count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS n_null FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS "table", 'order_approved_at' AS "column", count(*) FILTER (WHERE order_approved_at IS NULL) AS n_null FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS "table", 'order_delivered_carrier_date' AS "column", count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS n_null FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS "table", 'order_delivered_customer_date' AS "column", count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS n_null FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS "table", 'order_estimated_delivery_date' AS "column", count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS n_null FROM shop_orders
UNION ALL
SELECT 'order_items' AS "table", 'order_id' AS "column", count(*) FILTER (WHERE order_id IS NULL) AS n_null FROM order_items
UNION ALL
SELECT 'order_items' AS "table", 'order_item_id' AS "column", count(*) FILTER (WHERE order_item_id IS NULL) AS n_null FROM order_items
UNION ALL
SELECT 'order_items' AS "table", 'product_id' AS "column", count(*) FILTER (WHERE product_id IS NULL) AS n_null FROM order_items
UNION ALL
SELECT 'order_items' AS "table", 'seller_id' AS "column", count(*) FILTER (WHERE seller_id IS NULL) AS n_null FROM order_items
UNION ALL
SELECT 'order_items' AS "table", 'shipping_limit_date' AS "column", count(*) FILTER (WHERE shipping_limit_date IS NULL) AS n_null FROM order_items
UNION ALL
SELECT 'order_items' AS "table", 'price' AS "column", count(*) FILTER (WHERE price IS NULL) AS n_null FROM order_items
UNION ALL
SELECT 'order_items' AS "table", 'freight_value' AS "column", count(*) FILTER (WHERE freight_value IS NULL) AS n_null FROM order_items
UNION ALL
SELECT 'order_payments' AS "table", 'order_id' AS "column", count(*) FILTER (WHERE order_id IS NULL) AS n_null FROM order_payments
UNION ALL
SELECT 'order_payments' AS "table", 'payment_sequential' AS "column", count(*) FILTER (WHERE payment_sequential IS NULL) AS n_null FROM order_payments
UNION ALL
SELECT 'order_payments' AS "table", 'payment_type' AS "column", count(*) FILTER (WHERE payment_type IS NULL) AS n_null FROM order_payments
UNION ALL
SELECT 'order_payments' AS "table", 'payment_installments' AS "column", count(*) FILTER (WHERE payment_installments IS NULL) AS n_null FROM order_payments
UNION ALL
SELECT 'order_payments' AS "table", 'payment_value' AS "column", count(*) FILTER (WHERE payment_value IS NULL) AS n_null FROM order_payments
UNION ALL
SELECT 'order_reviews' AS "table", 'review_id' AS "column", count(*) FILTER (WHERE review_id IS NULL) AS n_null FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS "table", 'order_id' AS "column", count(*) FILTER (WHERE order_id IS NULL) AS n_null FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS "table", 'review_score' AS "column", count(*) FILTER (WHERE review_score IS NULL) AS n_null FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS "table", 'review_comment_title' AS "column", count(*) FILTER (WHERE review_comment_title IS NULL) AS n_null FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS "table", 'review_comment_message' AS "column", count(*) FILTER (WHERE review_comment_message IS NULL) AS n_null FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS "table", 'review_creation_date' AS "column", count(*) FILTER (WHERE review_creation_date IS NULL) AS n_null FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS "table", 'review_answer_timestamp' AS "column", count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS n_null FROM order_reviews
UNION ALL
SELECT 'customers' AS "table", 'customer_id' AS "column", count(*) FILTER (WHERE customer_id IS NULL) AS n_null FROM customers
UNION ALL
SELECT 'customers' AS "table", 'customer_unique_id' AS "column", count(*) FILTER (WHERE customer_unique_id IS NULL) AS n_null FROM customers
UNION ALL
SELECT 'customers' AS "table", 'customer_zip_code_prefix' AS "column", count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS n_null FROM customers
UNION ALL
SELECT 'customers' AS "table", 'customer_city' AS "column", count(*) FILTER (WHERE customer_city IS NULL) AS n_null FROM customers
UNION ALL
SELECT 'customers' AS "table", 'customer_state' AS "column", count(*) FILTER (WHERE customer_state IS NULL) AS n_null FROM customers
UNION ALL
SELECT 'sellers' AS "table", 'seller_id' AS "column", count(*) FILTER (WHERE seller_id IS NULL) AS n_null FROM sellers
UNION ALL
SELECT 'sellers' AS "table", 'seller_zip_code_prefix' AS "column", count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS n_null FROM sellers
UNION ALL
SELECT 'sellers' AS "table", 'seller_city' AS "column", count(*) FILTER (WHERE seller_city IS NULL) AS n_null FROM sellers
UNION ALL
SELECT 'sellers' AS "table", 'seller_state' AS "column", count(*) FILTER (WHERE seller_state IS NULL) AS n_null FROM sellers
UNION ALL
SELECT 'products' AS "table", 'product_id' AS "column", count(*) FILTER (WHERE product_id IS NULL) AS n_null FROM products
UNION ALL
SELECT 'products' AS "table", 'product_category_name' AS "column", count(*) FILTER (WHERE product_category_name IS NULL) AS n_null FROM products
UNION ALL
SELECT 'products' AS "table", 'product_name_lenght' AS "column", count(*) FILTER (WHERE product_name_lenght IS NULL) AS n_null FROM products
UNION ALL
SELECT 'products' AS "table", 'product_description_lenght' AS "column", count(*) FILTER (WHERE product_description_lenght IS NULL) AS n_null FROM products
UNION ALL
SELECT 'products' AS "table", 'product_photos_qty' AS "column", count(*) FILTER (WHERE product_photos_qty IS NULL) AS n_null FROM products
UNION ALL
SELECT 'products' AS "table", 'product_weight_g' AS "column", count(*) FILTER (WHERE product_weight_g IS NULL) AS n_null FROM products
UNION ALL
SELECT 'products' AS "table", 'product_length_cm' AS "column", count(*) FILTER (WHERE product_length_cm IS NULL) AS n_null FROM products
UNION ALL
SELECT 'products' AS "table", 'product_height_cm' AS "column", count(*) FILTER (WHERE product_height_cm IS NULL) AS n_null FROM products
UNION ALL
SELECT 'products' AS "table", 'product_width_cm' AS "column", count(*) FILTER (WHERE product_width_cm IS NULL) AS n_null FROM products
UNION ALL
SELECT 'category_names' AS "table", 'product_category_name' AS "column", count(*) FILTER (WHERE product_category_name IS NULL) AS n_null FROM category_names
UNION ALL
SELECT 'category_names' AS "table", 'product_category_name_english' AS "column", count(*) FILTER (WHERE product_category_name_english IS NULL) AS n_null FROM category_names
UNION ALL
SELECT 'geolocation' AS "table", 'geolocation_zip_code_prefix' AS "column", count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS n_null FROM geolocation
UNION ALL
SELECT 'geolocation' AS "table", 'geolocation_lat' AS "column", count(*) FILTER (WHERE geolocation_lat IS NULL) AS n_null FROM geolocation
UNION ALL
SELECT 'geolocation' AS "table", 'geolocation_lng' AS "column", count(*) FILTER (WHERE geolocation_lng IS NULL) AS n_null FROM geolocation
UNION ALL
SELECT 'geolocation' AS "table", 'geolocation_city' AS "column", count(*) FILTER (WHERE geolocation_city IS NULL) AS n_null FROM geolocation
UNION ALL
SELECT 'geolocation' AS "table", 'geolocation_state' AS "column", count(*) FILTER (WHERE geolocation_state IS NULL) AS n_null FROM geolocation
) WHERE n_null > 0
