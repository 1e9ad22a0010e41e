WITH deliveries AS (
  SELECT o.order_id,
         CAST(datediff('day', o.order_purchase_timestamp, o.order_delivered_customer_date) AS INTEGER) AS delay_days,
         COALESCE(o.order_delivered_customer_date > o.order_estimated_delivery_date, false) AS is_late,
         CAST(r.review_score AS SMALLINT) AS review_score
  FROM shop_orders o JOIN order_reviews r ON r.order_id = o.order_id
  WHERE o.order_status = 'delivered'
)
SELECT * FROM deliveries
