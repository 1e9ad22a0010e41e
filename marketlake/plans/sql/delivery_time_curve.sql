WITH o AS (SELECT DISTINCT * FROM shop_orders),
latest AS (
  SELECT max(greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date)) AS t FROM o
),
times AS (
  SELECT c.customer_state, o.order_status = 'delivered' AS arrived,
         CAST(CASE WHEN o.order_status = 'delivered' THEN date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE))
              ELSE date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(latest.t AS DATE)) END AS INTEGER) AS delay_days
  FROM o JOIN customers c USING (customer_id), latest
  WHERE (o.order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)
     OR o.order_status IN ('created', 'approved', 'processing', 'invoiced', 'shipped')
),
counts AS (SELECT customer_state, delay_days, count(*) AS n, count(*) FILTER (WHERE arrived) AS n_delivered FROM times GROUP BY 1, 2),
risk AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY customer_state ORDER BY delay_days DESC) AS BIGINT) AS n_at_risk FROM counts
)
SELECT customer_state, delay_days, n_at_risk, n_delivered,
       1 - product(1 - n_delivered / n_at_risk) OVER (PARTITION BY customer_state ORDER BY delay_days) AS share_delivered
FROM risk WHERE n_delivered > 0
