WITH deliveries AS (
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
cats AS (
  SELECT DISTINCT i.order_id, pe.product_category_name_english
  FROM order_items i JOIN products_en pe ON pe.product_id = i.product_id
)
SELECT c.product_category_name_english, count(*) AS n_reviews, avg(d.review_score) AS avg_score
FROM deliveries d JOIN cats c ON c.order_id = d.order_id
GROUP BY 1 ORDER BY n_reviews DESC, 1 NULLS FIRST
