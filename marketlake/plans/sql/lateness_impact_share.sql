WITH deliveries AS (
  SELECT o.order_id,
         CAST(datediff('day', o.order_purchase_timestamp, o.order_delivered_customer_date) AS INTEGER) AS delay_days,
         COALESCE(o.order_delivered_customer_date > o.order_estimated_delivery_date, false) AS is_late,
         CAST(r.review_score AS SMALLINT) AS review_score
  FROM shop_orders o JOIN order_reviews r ON r.order_id = o.order_id
  WHERE o.order_status = 'delivered'
),
g AS (SELECT is_late, count(*) AS "count", avg(review_score) AS avg_score FROM deliveries GROUP BY 1),
t AS (SELECT sum("count") AS total FROM g)
SELECT is_late, "count", avg_score, CASE WHEN (CAST(t.total AS HUGEINT)) IS NULL OR (CAST(t.total AS HUGEINT)) = 0 THEN NULL ELSE (CASE WHEN ((CAST("count" AS HUGEINT)) < 0) <> ((CAST(t.total AS HUGEINT)) < 0) AND (CAST("count" AS HUGEINT)) <> 0 THEN -1 ELSE 1 END) * CAST((20000 * abs(CAST("count" AS HUGEINT)) + abs(CAST(t.total AS HUGEINT))) // (2 * abs(CAST(t.total AS HUGEINT))) AS DOUBLE) / 100 END AS percentage
FROM g, t ORDER BY is_late
