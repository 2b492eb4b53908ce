SELECT o.order_id, c.customer_unique_id
FROM l_orders o JOIN l_customers c ON c.customer_id = o.customer_id
WHERE c.customer_unique_id IN (SELECT customer_unique_id FROM l_rfm_segments WHERE customer_segment = 'Champions')
