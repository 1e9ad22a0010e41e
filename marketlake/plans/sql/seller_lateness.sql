WITH late_by_order AS (
  SELECT order_id, bool_or(COALESCE(order_delivered_customer_date > order_estimated_delivery_date, false)) AS late
  FROM shop_orders WHERE order_status = 'delivered' GROUP BY 1
),
per_order AS (
  SELECT i.seller_id, i.order_id, bool_or(l.late) AS late
  FROM order_items i JOIN late_by_order l ON l.order_id = i.order_id GROUP BY 1, 2
),
g AS (SELECT seller_id, count(*) AS n_orders, count(*) FILTER (WHERE late) AS n_late FROM per_order GROUP BY 1)
SELECT seller_id, n_orders, n_late, CASE WHEN (CAST(n_orders AS HUGEINT)) IS NULL OR (CAST(n_orders AS HUGEINT)) = 0 THEN NULL ELSE (CASE WHEN ((CAST(n_late AS HUGEINT)) < 0) <> ((CAST(n_orders AS HUGEINT)) < 0) AND (CAST(n_late AS HUGEINT)) <> 0 THEN -1 ELSE 1 END) * CAST((20000 * abs(CAST(n_late AS HUGEINT)) + abs(CAST(n_orders AS HUGEINT))) // (2 * abs(CAST(n_orders AS HUGEINT))) AS DOUBLE) / 100 END AS lateness_pct
FROM g ORDER BY n_orders DESC, seller_id NULLS FIRST
