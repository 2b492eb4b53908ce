SELECT order_id, stage, moment FROM (
  SELECT order_id, 1 AS r, 'Purchased' AS stage, order_purchase_timestamp AS moment FROM l_orders
  UNION ALL SELECT order_id, 2, 'Approved', order_approved_at FROM l_orders
  UNION ALL SELECT order_id, 3, 'Carrier', order_delivered_carrier_date FROM l_orders
  UNION ALL SELECT order_id, 4, 'Delivered', order_delivered_customer_date FROM l_orders
  UNION ALL SELECT order_id, 5, 'Estimated', order_estimated_delivery_date FROM l_orders
) WHERE moment IS NOT NULL ORDER BY order_id, r
