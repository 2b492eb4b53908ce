, pm AS (
  SELECT p.payment_type, COUNT(*) AS transactions, CAST(ROUND(SUM(p.payment_value), 2) AS DECIMAL(18,2)) AS total_value
  FROM l_payments p WHERE p.order_id IN (SELECT order_id FROM l_scope)
  GROUP BY 1
)
SELECT CAST(SUM(total_value) AS DECIMAL(18,2)) AS total_payment_value,
  CAST(SUM(transactions) AS BIGINT) AS total_transactions,
  CAST(COUNT(*) AS BIGINT) AS payment_methods
FROM pm HAVING COUNT(*) > 0
