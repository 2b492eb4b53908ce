SELECT p.payment_type,
  CAST(COUNT(*) AS BIGINT) AS transactions,
  CAST(ROUND(SUM(p.payment_value), 2) AS DECIMAL(18,2)) AS total_value,
  CAST(ROUND(CAST(SUM(p.payment_value) / COUNT(p.payment_value) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) AS average_transaction,
  CAST(ROUND(CAST(SUM(p.payment_installments) / COUNT(p.payment_installments) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) AS average_installments
FROM l_payments p WHERE p.order_id IN (SELECT order_id FROM l_scope)
GROUP BY 1 ORDER BY total_value DESC, payment_type
