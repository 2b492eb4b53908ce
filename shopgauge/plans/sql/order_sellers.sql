SELECT DISTINCT i.order_id, i.seller_id, s.seller_city, s.seller_state
FROM l_items i LEFT JOIN l_sellers s ON s.seller_id = i.seller_id
