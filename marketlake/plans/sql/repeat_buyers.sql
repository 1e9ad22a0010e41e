WITH sales AS (
  SELECT o.order_id, o.customer_id, CAST(substr(strftime(o.order_purchase_timestamp, '%Y-%m'), 1, 4) AS INTEGER) AS year
  FROM shop_orders o JOIN order_payments p ON p.order_id = o.order_id
  WHERE o.order_status IS NOT NULL AND o.order_status <> 'canceled'
),
per_buyer AS (
  SELECT s.year, c.customer_unique_id, count(DISTINCT s.order_id) AS n
  FROM sales s JOIN customers c ON c.customer_id = s.customer_id
  GROUP BY 1, 2
),
g AS (SELECT year, count(*) AS n_buyers, count(*) FILTER (WHERE n >= 2) AS n_repeat FROM per_buyer GROUP BY 1)
SELECT year, n_buyers, n_repeat,
       CASE WHEN n_buyers = 0 THEN NULL
            ELSE CAST((20000 * CAST(n_repeat AS HUGEINT) + n_buyers) // (2 * CAST(n_buyers AS HUGEINT)) AS DOUBLE) / 100 END
         AS repeat_pct
FROM g ORDER BY year
