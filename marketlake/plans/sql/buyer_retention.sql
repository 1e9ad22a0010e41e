WITH bought AS (
  SELECT DISTINCT c.customer_unique_id AS buyer, date_trunc('month', o.order_purchase_timestamp) AS month
  FROM shop_orders o JOIN order_payments p ON p.order_id = o.order_id JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_status IS NOT NULL AND o.order_status <> 'canceled'
),
firsts AS (SELECT buyer, min(month) AS cohort FROM bought GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY 1),
g AS (
  SELECT f.cohort, CAST(date_diff('month', f.cohort, b.month) AS INTEGER) AS months_since, count(*) AS n_buyers
  FROM bought b JOIN firsts f ON f.buyer = b.buyer GROUP BY 1, 2
)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, g.months_since, g.n_buyers,
       CAST((20000 * CAST(g.n_buyers AS HUGEINT) + s.n) // (2 * CAST(s.n AS HUGEINT)) AS DOUBLE) / 100 AS retention_pct
FROM g JOIN sizes s ON s.cohort = g.cohort
ORDER BY 1, 2
