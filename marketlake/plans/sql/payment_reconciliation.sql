WITH lines AS (
  SELECT DISTINCT order_id, order_item_id, CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price,
         CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(10,2)) AS freight
  FROM order_items
),
payments AS (
  SELECT DISTINCT order_id, payment_sequential, CAST(CAST(payment_value AS VARCHAR) AS DECIMAL(10,2)) AS amount FROM order_payments
),
b AS (SELECT order_id, CAST(sum(price + freight) AS DECIMAL(20,2)) AS billed FROM lines GROUP BY 1),
p AS (SELECT order_id, CAST(sum(amount) AS DECIMAL(20,2)) AS paid FROM payments GROUP BY 1),
t AS (SELECT order_id, billed, paid, CAST(coalesce(paid, 0) - coalesce(billed, 0) AS DECIMAL(20,2)) AS difference FROM b FULL JOIN p USING (order_id))
SELECT t.order_id, o.order_status, t.billed, t.paid, t.difference
FROM t LEFT JOIN (SELECT DISTINCT order_id, order_status FROM shop_orders) o ON o.order_id = t.order_id
WHERE t.difference <> 0
