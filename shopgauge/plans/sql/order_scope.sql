SELECT order_id, customer_id, customer_unique_id, customer_state FROM l_scope
