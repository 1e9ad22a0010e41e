WITH payments AS (
  SELECT order_id,
         CAST(payment_sequential AS SMALLINT) AS payment_sequential,
         CASE WHEN payment_type = 'not_defined' THEN 'voucher' ELSE payment_type END AS payment_type,
         CAST(payment_installments AS SMALLINT) AS payment_installments,
         CAST(CAST(payment_value AS VARCHAR) AS DECIMAL(10,2)) AS payment_value
  FROM order_payments
),
sales AS (
  SELECT o.order_id, o.customer_id, p.payment_value, p.payment_type, strftime(o.order_purchase_timestamp, '%Y-%m') AS month_year
  FROM shop_orders o JOIN payments p ON p.order_id = o.order_id
  WHERE o.order_status IS NOT NULL AND o.order_status <> 'canceled'
)
SELECT CAST(substr(month_year, 1, 4) AS INTEGER) AS year, CAST(sum(payment_value) AS DECIMAL(20,2)) AS annual_CA
FROM sales GROUP BY 1 ORDER BY 1
