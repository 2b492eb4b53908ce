SELECT * FROM l_rfm_segments ORDER BY monetary DESC, customer_unique_id
