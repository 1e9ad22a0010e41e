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
),
m AS (SELECT month_year, sum(payment_value) AS monthly_CA FROM sales GROUP BY 1),
p AS (SELECT strftime(CAST(month_year || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS month_year, monthly_CA AS prev_CA FROM m)
SELECT m.month_year, CAST(m.monthly_CA AS DECIMAL(20,2)) AS monthly_CA, CAST(p.prev_CA AS DECIMAL(20,2)) AS prev_CA,
       CASE WHEN (CAST((p.prev_CA) * 100 AS HUGEINT)) IS NULL OR (CAST((p.prev_CA) * 100 AS HUGEINT)) = 0 THEN NULL ELSE (CASE WHEN ((CAST((m.monthly_CA - p.prev_CA) * 100 AS HUGEINT)) < 0) <> ((CAST((p.prev_CA) * 100 AS HUGEINT)) < 0) AND (CAST((m.monthly_CA - p.prev_CA) * 100 AS HUGEINT)) <> 0 THEN -1 ELSE 1 END) * CAST((20000 * abs(CAST((m.monthly_CA - p.prev_CA) * 100 AS HUGEINT)) + abs(CAST((p.prev_CA) * 100 AS HUGEINT))) // (2 * abs(CAST((p.prev_CA) * 100 AS HUGEINT))) AS DOUBLE) / 100 END AS growth_pct
FROM m LEFT JOIN p ON p.month_year = m.month_year ORDER BY m.month_year
