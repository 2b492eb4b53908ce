SELECT order_id, order_status, order_purchase_timestamp FROM l_orders
WHERE CAST(order_purchase_timestamp AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'
