SELECT order_id, CAST(order_item_id AS SMALLINT) AS order_item_id, product_id, seller_id,
       shipping_limit_date, CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price, CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(10,2)) AS freight_value
FROM order_items
