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
),
cat AS (SELECT product_category_name_english, sum(price) AS CA FROM products_sellers GROUP BY 1),
t AS (SELECT sum(CA) AS total FROM cat)
SELECT product_category_name_english, CAST(CA AS DECIMAL(20,2)) AS CA, CASE WHEN (CAST((t.total) * 100 AS HUGEINT)) IS NULL OR (CAST((t.total) * 100 AS HUGEINT)) = 0 THEN NULL ELSE (CASE WHEN ((CAST((CA) * 100 AS HUGEINT)) < 0) <> ((CAST((t.total) * 100 AS HUGEINT)) < 0) AND (CAST((CA) * 100 AS HUGEINT)) <> 0 THEN -1 ELSE 1 END) * CAST((20000 * abs(CAST((CA) * 100 AS HUGEINT)) + abs(CAST((t.total) * 100 AS HUGEINT))) // (2 * abs(CAST((t.total) * 100 AS HUGEINT))) AS DOUBLE) / 100 END AS percentage
FROM cat, t ORDER BY CA DESC, product_category_name_english NULLS FIRST LIMIT 10
