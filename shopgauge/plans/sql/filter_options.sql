SELECT * FROM (
  SELECT DISTINCT 'state' AS dimension, customer_state AS value FROM l_customers WHERE customer_state IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'payment_type' AS dimension, payment_type AS value FROM l_payments WHERE payment_type IS NOT NULL
) ORDER BY CASE WHEN dimension = 'state' THEN 0 ELSE 1 END, value
