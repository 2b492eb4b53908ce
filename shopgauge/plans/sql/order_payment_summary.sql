SELECT o.order_id,
  string_agg(DISTINCT p.payment_type, ', ' ORDER BY p.payment_type) AS payment_type,
  MAX(p.payment_installments) AS payment_installments,
  CAST(SUM(p.payment_value) AS DECIMAL(18,2)) AS payment_value
FROM l_orders o LEFT JOIN l_payments p ON p.order_id = o.order_id
GROUP BY o.order_id
