, po AS (SELECT order_id, SUM(payment_value) AS s, COUNT(payment_value) AS n FROM l_payments GROUP BY order_id),
ro AS (SELECT order_id, SUM(review_score) AS s, COUNT(review_score) AS n FROM l_reviews GROUP BY order_id)
SELECT c.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
  CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS total_orders,
  CAST(COALESCE(ROUND(SUM(po.s), 2), 0) AS DECIMAL(18,2)) AS total_revenue,
  CAST(COALESCE(ROUND(CAST(SUM(po.s) / NULLIF(SUM(po.n), 0) AS DECIMAL(38,12)), 2), 0) AS DECIMAL(18,2)) AS average_order_value,
  MAX(o.order_purchase_timestamp) AS last_purchase_date,
  CAST(COALESCE(ROUND(CAST(SUM(ro.s) / NULLIF(SUM(ro.n), 0) AS DECIMAL(38,12)), 2), 0) AS DECIMAL(18,2)) AS average_review_score
FROM l_customers c
LEFT JOIN l_orders o ON o.customer_id = c.customer_id
LEFT JOIN po ON po.order_id = o.order_id
LEFT JOIN ro ON ro.order_id = o.order_id
GROUP BY c.customer_id, c.customer_unique_id, c.customer_city, c.customer_state
