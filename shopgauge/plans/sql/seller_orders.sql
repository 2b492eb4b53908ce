SELECT i.seller_id, o.order_id, c.customer_unique_id,
  CAST(o.order_purchase_timestamp AS DATE) AS order_date, o.order_status,
  CAST(COUNT(DISTINCT i.order_item_id) AS BIGINT) AS items,
  CAST(COALESCE(ROUND(SUM(i.price + i.freight_value), 2), 0) AS DECIMAL(18,2)) AS seller_order_value
FROM l_sellers s
JOIN l_items i ON i.seller_id = s.seller_id
JOIN l_orders o ON o.order_id = i.order_id
JOIN l_customers c ON c.customer_id = o.customer_id
GROUP BY i.seller_id, o.order_id, c.customer_unique_id, o.order_purchase_timestamp, o.order_status
ORDER BY i.seller_id, o.order_purchase_timestamp DESC NULLS LAST, o.order_id
