WITH orders_d AS (
  SELECT DISTINCT order_id, customer_id,
         CAST(datediff('day', order_purchase_timestamp, order_delivered_customer_date) AS INTEGER) AS delay_days,
         COALESCE(order_delivered_customer_date > order_estimated_delivery_date, false) AS late
  FROM shop_orders WHERE order_status = 'delivered'
),
g AS (
  SELECT c.customer_state, count(*) AS n_orders, avg(o.delay_days) AS avg_delivery_days,
         count(*) FILTER (WHERE o.late) AS n_late
  FROM orders_d o JOIN customers c ON c.customer_id = o.customer_id
  GROUP BY 1
)
SELECT customer_state, n_orders, avg_delivery_days, n_late,
       CASE WHEN n_orders = 0 THEN NULL
            ELSE CAST((20000 * CAST(n_late AS HUGEINT) + n_orders) // (2 * CAST(n_orders AS HUGEINT)) AS DOUBLE) / 100 END
         AS lateness_pct
FROM g ORDER BY customer_state NULLS FIRST
