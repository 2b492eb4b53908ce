, top_state AS (SELECT customer_state FROM l_customers GROUP BY 1 ORDER BY COUNT(*) DESC, customer_state LIMIT 1)
SELECT s.order_id, s.customer_id, s.customer_unique_id, s.customer_state FROM l_scope s
WHERE CAST(s.order_purchase_timestamp AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'
  AND s.customer_state = (SELECT customer_state FROM top_state)
  AND s.customer_unique_id IN (SELECT customer_unique_id FROM l_rfm_segments WHERE customer_segment = 'Champions')
  AND EXISTS (SELECT 1 FROM l_payments p WHERE p.order_id = s.order_id AND p.payment_type = 'credit_card')
