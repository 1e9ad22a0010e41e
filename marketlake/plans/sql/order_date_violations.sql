SELECT 'delivered_no_approval' AS rule, count(*) FILTER (WHERE order_status = 'delivered' AND order_approved_at IS NULL) AS n_rows FROM shop_orders
UNION ALL
SELECT 'delivered_no_customer_date' AS rule, count(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL) AS n_rows FROM shop_orders
UNION ALL
SELECT 'delivered_no_carrier_date' AS rule, count(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_carrier_date IS NULL) AS n_rows FROM shop_orders
