WITH payments AS (
  SELECT order_id,
         CAST(payment_sequential AS SMALLINT) AS payment_sequential,
         CASE WHEN payment_type = 'not_defined' THEN 'voucher' ELSE payment_type END AS payment_type,
         CAST(payment_installments AS SMALLINT) AS payment_installments,
         CAST(CAST(payment_value AS VARCHAR) AS DECIMAL(10,2)) AS payment_value
  FROM order_payments
),
sales_items AS (
  SELECT o.order_id, o.customer_id, p.payment_type, p.payment_value, CAST(CAST(i.price AS VARCHAR) AS DECIMAL(10,2)) AS price, strftime(o.order_purchase_timestamp, '%Y-%m') AS month_year
  FROM shop_orders o
  JOIN payments p ON p.order_id = o.order_id
  JOIN order_items i ON i.order_id = o.order_id
  WHERE o.order_status = 'delivered'
),
item_prices AS (SELECT DISTINCT order_id, month_year, price FROM sales_items),
per_order AS (SELECT order_id, sum(price) AS s FROM item_prices GROUP BY 1)
SELECT CASE WHEN count(*) = 0 THEN NULL ELSE CAST(sum(s) AS DOUBLE) / count(*) END AS average_cart FROM per_order
