SELECT c.customer_state,
  CAST(ROUND(SUM(p.payment_value), 2) AS DECIMAL(18,2)) AS total_revenue,
  CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS total_orders
FROM l_customers c JOIN l_orders o ON o.customer_id = c.customer_id JOIN l_payments p ON p.order_id = o.order_id
GROUP BY 1 ORDER BY total_revenue, customer_state
