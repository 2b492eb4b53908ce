SELECT c.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
  CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS total_orders,
  CAST(COALESCE(ROUND(SUM(p.payment_value), 2), 0) AS DECIMAL(18,2)) AS total_revenue,
  CAST(COALESCE(ROUND(CAST(SUM(p.payment_value) / NULLIF(COUNT(p.payment_value), 0) AS DECIMAL(38,12)), 2), 0) AS DECIMAL(18,2)) AS average_order_value,
  MAX(o.order_purchase_timestamp) AS last_purchase_date,
  CAST(COALESCE(ROUND(CAST(SUM(r.review_score) / NULLIF(COUNT(r.review_score), 0) AS DECIMAL(38,12)), 2), 0) AS DECIMAL(18,2)) AS average_review_score
FROM l_customers c
LEFT JOIN l_orders o ON o.customer_id = c.customer_id
LEFT JOIN l_payments p ON p.order_id = o.order_id
LEFT JOIN l_reviews r ON r.order_id = o.order_id
GROUP BY c.customer_id, c.customer_unique_id, c.customer_city, c.customer_state
