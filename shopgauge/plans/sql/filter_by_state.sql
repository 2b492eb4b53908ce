, top_state AS (SELECT customer_state FROM l_customers GROUP BY 1 ORDER BY COUNT(*) DESC, customer_state LIMIT 1)
SELECT o.order_id, o.customer_id, c.customer_state
FROM l_orders o JOIN l_customers c ON c.customer_id = o.customer_id
WHERE c.customer_state = (SELECT customer_state FROM top_state)
