SELECT CAST(date_trunc('month', s.order_purchase_timestamp) AS DATE) AS month,
  CAST(ROUND(SUM(p.payment_value), 2) AS DECIMAL(18,2)) AS revenue
FROM l_scope s JOIN l_payments p ON p.order_id = s.order_id
GROUP BY 1 ORDER BY 1
