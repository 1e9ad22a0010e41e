WITH bought AS (
  SELECT c.customer_unique_id, o.order_id, CAST(o.order_purchase_timestamp AS DATE) AS day,
         CAST(round(CAST(CAST(p.payment_value AS VARCHAR) AS DECIMAL(18,6)), 2) AS DECIMAL(10,2)) AS v
  FROM shop_orders o JOIN order_payments p ON p.order_id = o.order_id JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_status IS NOT NULL AND o.order_status <> 'canceled'
),
buyers AS (
  SELECT customer_unique_id, CAST((SELECT max(day) FROM bought) - max(day) AS INTEGER) AS recency_days,
         count(DISTINCT order_id) AS n_orders, CAST(sum(v) AS DECIMAL(20,2)) AS total_spent
  FROM bought GROUP BY 1
)
SELECT customer_unique_id, recency_days, n_orders, total_spent,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM buyers
