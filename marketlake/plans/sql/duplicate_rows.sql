WITH gap_stats AS (
  SELECT CAST(sum(datediff('second', order_purchase_timestamp, order_approved_at)) AS HUGEINT) AS s,
         CAST(count(*) AS HUGEINT) AS n
  FROM shop_orders WHERE order_approved_at IS NOT NULL
),
gap_parts AS (
  SELECT n, ((s % n) + n) % n AS r, (s - (((s % n) + n) % n)) // n AS q FROM gap_stats WHERE n > 0
),
gap AS (
  SELECT CAST(q + CASE WHEN 2 * r > n OR (2 * r = n AND ((q % 2) + 2) % 2 = 1) THEN 1 ELSE 0 END AS BIGINT) AS gap_seconds
  FROM gap_parts
  UNION ALL SELECT NULL WHERE (SELECT n FROM gap_stats) = 0
),
filled AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, CASE WHEN o.order_approved_at IS NULL AND o.order_status = 'delivered' AND g.gap_seconds IS NOT NULL THEN o.order_purchase_timestamp + to_seconds(g.gap_seconds) ELSE o.order_approved_at END AS order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date, g.gap_seconds
  FROM shop_orders o, gap g
),
repaired AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
         CASE WHEN o.order_approved_at < o.order_purchase_timestamp AND o.gap_seconds IS NOT NULL
              THEN o.order_purchase_timestamp + to_seconds(o.gap_seconds) ELSE o.order_approved_at END AS order_approved_at,
         o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date
  FROM filled o
),
payments AS (
  SELECT order_id,
         CAST(payment_sequential AS SMALLINT) AS payment_sequential,
         CASE WHEN payment_type = 'not_defined' THEN 'voucher' ELSE payment_type END AS payment_type,
         CAST(payment_installments AS SMALLINT) AS payment_installments,
         CAST(CAST(payment_value AS VARCHAR) AS DECIMAL(10,2)) AS payment_value
  FROM order_payments
)
SELECT 'shop_orders' AS "table", CAST((SELECT count(*) FROM repaired x) - (SELECT count(*) FROM (SELECT DISTINCT * FROM repaired y)) AS BIGINT) AS n_duplicates
UNION ALL
SELECT 'order_items' AS "table", CAST((SELECT count(*) FROM (SELECT order_id, CAST(order_item_id AS SMALLINT) AS order_item_id, product_id, seller_id,
       shipping_limit_date, CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price, CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(10,2)) AS freight_value
FROM order_items) x) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT order_id, CAST(order_item_id AS SMALLINT) AS order_item_id, product_id, seller_id,
       shipping_limit_date, CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price, CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(10,2)) AS freight_value
FROM order_items) y)) AS BIGINT) AS n_duplicates
UNION ALL
SELECT 'order_payments' AS "table", CAST((SELECT count(*) FROM payments x) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments y)) AS BIGINT) AS n_duplicates
UNION ALL
SELECT 'order_reviews' AS "table", CAST((SELECT count(*) FROM (SELECT review_id, order_id, CAST(review_score AS SMALLINT) AS review_score, review_comment_title,
       review_comment_message, review_creation_date, review_answer_timestamp
FROM order_reviews) x) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT review_id, order_id, CAST(review_score AS SMALLINT) AS review_score, review_comment_title,
       review_comment_message, review_creation_date, review_answer_timestamp
FROM order_reviews) y)) AS BIGINT) AS n_duplicates
UNION ALL
SELECT 'customers' AS "table", CAST((SELECT count(*) FROM customers x) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers y)) AS BIGINT) AS n_duplicates
UNION ALL
SELECT 'sellers' AS "table", CAST((SELECT count(*) FROM sellers x) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers y)) AS BIGINT) AS n_duplicates
UNION ALL
SELECT 'products' AS "table", CAST((SELECT count(*) FROM (SELECT product_id, product_category_name,
       CAST(product_name_lenght AS SMALLINT) AS product_name_lenght,
       CAST(product_description_lenght AS SMALLINT) AS product_description_lenght,
       CAST(product_photos_qty AS SMALLINT) AS product_photos_qty, CAST(product_weight_g AS INTEGER) AS product_weight_g,
       CAST(product_length_cm AS SMALLINT) AS product_length_cm,
       CAST(product_height_cm AS SMALLINT) AS product_height_cm,
       CAST(product_width_cm AS SMALLINT) AS product_width_cm
FROM products) x) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT product_id, product_category_name,
       CAST(product_name_lenght AS SMALLINT) AS product_name_lenght,
       CAST(product_description_lenght AS SMALLINT) AS product_description_lenght,
       CAST(product_photos_qty AS SMALLINT) AS product_photos_qty, CAST(product_weight_g AS INTEGER) AS product_weight_g,
       CAST(product_length_cm AS SMALLINT) AS product_length_cm,
       CAST(product_height_cm AS SMALLINT) AS product_height_cm,
       CAST(product_width_cm AS SMALLINT) AS product_width_cm
FROM products) y)) AS BIGINT) AS n_duplicates
UNION ALL
SELECT 'category_names' AS "table", CAST((SELECT count(*) FROM category_names x) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_names y)) AS BIGINT) AS n_duplicates
UNION ALL
SELECT 'geolocation' AS "table", CAST((SELECT count(*) FROM geolocation x) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation y)) AS BIGINT) AS n_duplicates
