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
m AS (SELECT month_year, sum(payment_value) AS monthly_CA FROM sales_items GROUP BY 1),
t AS (SELECT sum(monthly_CA) AS total FROM m)
SELECT month_year, CAST(monthly_CA AS DECIMAL(20,2)) AS monthly_CA, CASE WHEN (CAST((t.total) * 100 AS HUGEINT)) IS NULL OR (CAST((t.total) * 100 AS HUGEINT)) = 0 THEN NULL ELSE (CASE WHEN ((CAST((monthly_CA) * 100 AS HUGEINT)) < 0) <> ((CAST((t.total) * 100 AS HUGEINT)) < 0) AND (CAST((monthly_CA) * 100 AS HUGEINT)) <> 0 THEN -1 ELSE 1 END) * CAST((20000 * abs(CAST((monthly_CA) * 100 AS HUGEINT)) + abs(CAST((t.total) * 100 AS HUGEINT))) // (2 * abs(CAST((t.total) * 100 AS HUGEINT))) AS DOUBLE) / 100 END AS percentage
FROM m, t ORDER BY month_year
