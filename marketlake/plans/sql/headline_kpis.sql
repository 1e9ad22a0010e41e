WITH payments AS (
  SELECT order_id,
         CAST(payment_sequential AS SMALLINT) AS payment_sequential,
         CASE WHEN payment_type = 'not_defined' THEN 'voucher' ELSE payment_type END AS payment_type,
         CAST(payment_installments AS SMALLINT) AS payment_installments,
         CAST(CAST(payment_value AS VARCHAR) AS DECIMAL(10,2)) AS payment_value
  FROM order_payments
),
sales AS (
  SELECT o.order_id, o.customer_id, p.payment_value, p.payment_type, strftime(o.order_purchase_timestamp, '%Y-%m') AS month_year
  FROM shop_orders o JOIN payments p ON p.order_id = o.order_id
  WHERE o.order_status IS NOT NULL AND o.order_status <> 'canceled'
),
deliveries AS (
  SELECT o.order_id,
         CAST(datediff('day', o.order_purchase_timestamp, o.order_delivered_customer_date) AS INTEGER) AS delay_days,
         COALESCE(o.order_delivered_customer_date > o.order_estimated_delivery_date, false) AS is_late,
         CAST(r.review_score AS SMALLINT) AS review_score
  FROM shop_orders o JOIN order_reviews r ON r.order_id = o.order_id
  WHERE o.order_status = 'delivered'
),
products_en AS (
  SELECT p.product_id, p.product_category_name,
         CAST(p.product_name_lenght AS SMALLINT) AS product_name_lenght,
         CAST(p.product_description_lenght AS SMALLINT) AS product_description_lenght,
         CAST(p.product_photos_qty AS SMALLINT) AS product_photos_qty,
         CAST(p.product_weight_g AS INTEGER) AS product_weight_g,
         CAST(p.product_length_cm AS SMALLINT) AS product_length_cm,
         CAST(p.product_height_cm AS SMALLINT) AS product_height_cm,
         CAST(p.product_width_cm AS SMALLINT) AS product_width_cm,
         c.product_category_name_english
  FROM products p LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
),
products_sellers AS (
  SELECT i.order_id, i.product_id, pe.product_category_name_english, CAST(CAST(i.price AS VARCHAR) AS DECIMAL(10,2)) AS price,
         i.seller_id, s.seller_city, s.seller_state
  FROM order_items i
  JOIN products_en pe ON pe.product_id = i.product_id
  JOIN sellers s ON s.seller_id = i.seller_id
),
cat AS (SELECT product_category_name_english, sum(price) AS CA FROM products_sellers GROUP BY 1),
cat_t AS (SELECT sum(CA) AS total FROM cat),
top_cat AS (
  SELECT product_category_name_english, CASE WHEN (CAST((cat_t.total) * 100 AS HUGEINT)) IS NULL OR (CAST((cat_t.total) * 100 AS HUGEINT)) = 0 THEN NULL ELSE (CASE WHEN ((CAST((CA) * 100 AS HUGEINT)) < 0) <> ((CAST((cat_t.total) * 100 AS HUGEINT)) < 0) AND (CAST((CA) * 100 AS HUGEINT)) <> 0 THEN -1 ELSE 1 END) * CAST((20000 * abs(CAST((CA) * 100 AS HUGEINT)) + abs(CAST((cat_t.total) * 100 AS HUGEINT))) // (2 * abs(CAST((cat_t.total) * 100 AS HUGEINT))) AS DOUBLE) / 100 END AS pct
  FROM cat, cat_t ORDER BY CA DESC, product_category_name_english NULLS FIRST LIMIT 1
),
pay AS (SELECT payment_type, count(*) AS n FROM sales GROUP BY 1),
pay_t AS (SELECT sum(n) AS total FROM pay),
top_pay AS (
  SELECT payment_type, CASE WHEN (CAST(pay_t.total AS HUGEINT)) IS NULL OR (CAST(pay_t.total AS HUGEINT)) = 0 THEN NULL ELSE (CASE WHEN ((CAST(n AS HUGEINT)) < 0) <> ((CAST(pay_t.total AS HUGEINT)) < 0) AND (CAST(n AS HUGEINT)) <> 0 THEN -1 ELSE 1 END) * CAST((20000 * abs(CAST(n AS HUGEINT)) + abs(CAST(pay_t.total AS HUGEINT))) // (2 * abs(CAST(pay_t.total AS HUGEINT))) AS DOUBLE) / 100 END AS pct
  FROM pay, pay_t ORDER BY n DESC, payment_type NULLS FIRST LIMIT 1
),
per_order AS (SELECT order_id, sum(payment_value) AS s FROM sales GROUP BY 1),
dk AS (SELECT avg(delay_days) AS avg_delivery_days,
       CASE WHEN count(*) = 0 THEN NULL ELSE CAST(100 * count(*) FILTER (WHERE is_late) AS DOUBLE) / count(*) END AS lateness_rate_pct,
       avg(review_score) AS avg_review_score
FROM deliveries)
SELECT (SELECT CAST(sum(payment_value) AS DECIMAL(20,2)) FROM sales) AS total_revenue,
       (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE CAST(sum(s) AS DOUBLE) / count(*) END FROM per_order) AS average_cart,
       dk.avg_delivery_days, dk.lateness_rate_pct, dk.avg_review_score,
       (SELECT product_category_name_english FROM top_cat) AS top_category,
       (SELECT pct FROM top_cat) AS top_category_pct,
       (SELECT payment_type FROM top_pay) AS top_payment_type,
       (SELECT pct FROM top_pay) AS top_payment_pct
FROM dk
