WITH products_en AS (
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
)
SELECT CAST(sum(price) AS DECIMAL(20,2)) AS total FROM products_sellers
