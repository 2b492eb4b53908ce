SELECT CAST(ROW_NUMBER() OVER (ORDER BY order_id NULLS LAST, payment_sequential, payment_type,
    payment_installments, payment_value) AS BIGINT) AS payment_id,
  order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM l_payments
