SELECT CAST(MIN(order_purchase_timestamp) AS DATE) AS min_date, CAST(MAX(order_purchase_timestamp) AS DATE) AS max_date FROM l_orders
