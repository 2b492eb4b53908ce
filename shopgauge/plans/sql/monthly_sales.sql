SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS month,
  CAST(ROUND(SUM(p.payment_value), 2) AS DECIMAL(18,2)) AS total_revenue,
  CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS total_orders
FROM l_orders o JOIN l_payments p ON p.order_id = o.order_id
GROUP BY 1 ORDER BY 1 NULLS LAST
