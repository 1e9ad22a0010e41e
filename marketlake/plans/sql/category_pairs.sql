WITH held AS (
  SELECT DISTINCT i.order_id, n.product_category_name_english AS category
  FROM order_items i JOIN products p ON p.product_id = i.product_id JOIN sellers s ON s.seller_id = i.seller_id
  JOIN category_names n ON n.product_category_name = p.product_category_name
),
alone AS (SELECT category, count(*) AS n FROM held GROUP BY 1)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_orders,
       count(*) * (SELECT count(DISTINCT order_id) FROM held) / (any_value(x.n) * any_value(y.n)) AS lift
FROM held a JOIN held b ON b.order_id = a.order_id AND a.category < b.category
JOIN alone x ON x.category = a.category JOIN alone y ON y.category = b.category
GROUP BY 1, 2
