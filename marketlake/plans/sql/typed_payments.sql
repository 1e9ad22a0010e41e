SELECT order_id, CAST(payment_sequential AS SMALLINT) AS payment_sequential, payment_type,
       CAST(payment_installments AS SMALLINT) AS payment_installments, CAST(CAST(payment_value AS VARCHAR) AS DECIMAL(10,2)) AS payment_value
FROM order_payments
