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
)
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, CASE WHEN o.order_approved_at IS NULL AND o.order_status = 'delivered' AND g.gap_seconds IS NOT NULL THEN o.order_purchase_timestamp + to_seconds(g.gap_seconds) ELSE o.order_approved_at END AS order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date
FROM shop_orders o, gap g
