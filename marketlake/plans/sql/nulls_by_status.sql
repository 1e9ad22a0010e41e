SELECT order_status,
       count(*) FILTER (WHERE order_approved_at IS NULL) AS null_approved,
       count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS null_carrier,
       count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS null_customer
FROM shop_orders GROUP BY order_status ORDER BY order_status NULLS FIRST
