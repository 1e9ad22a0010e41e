WITH delivered_paid AS (
  SELECT DISTINCT o.order_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS month_year
  FROM shop_orders o
  WHERE o.order_status = 'delivered' AND o.order_id IN (SELECT order_id FROM order_payments)
),
item_prices_exact AS (
  SELECT i.order_id, d.month_year, CAST(CAST(i.price AS VARCHAR) AS DECIMAL(10,2)) AS price
  FROM order_items i JOIN delivered_paid d ON d.order_id = i.order_id
)
SELECT * FROM item_prices_exact
