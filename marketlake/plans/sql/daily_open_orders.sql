WITH o AS (
  SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS bought, CAST(order_delivered_carrier_date AS DATE) AS carrier,
         CAST(order_estimated_delivery_date AS DATE) AS promised,
         CASE WHEN order_status = 'delivered' THEN CAST(order_delivered_customer_date AS DATE) END AS arrived
  FROM shop_orders
  WHERE (order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)
     OR order_status IN ('created', 'approved', 'processing', 'invoiced', 'shipped')
),
days AS (SELECT CAST(unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, count(order_id) AS n_open, count(order_id) FILTER (WHERE carrier <= day) AS n_with_carrier,
       count(order_id) FILTER (WHERE promised <= day) AS n_overdue
FROM days LEFT JOIN o ON bought <= day AND (arrived IS NULL OR arrived > day)
GROUP BY day
