SELECT o.order_id, o.customer_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state
FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
