SELECT s.seller_id, s.seller_zip_code_prefix, s.seller_city, s.seller_state,
  CAST(COUNT(DISTINCT i.order_id) AS BIGINT) AS total_orders,
  CAST(COUNT(DISTINCT i.product_id) AS BIGINT) AS unique_products,
  CAST(COUNT(DISTINCT o.customer_id) AS BIGINT) AS unique_customers,
  CAST(COALESCE(ROUND(SUM(i.price + i.freight_value), 2), 0) AS DECIMAL(18,2)) AS seller_gmv
FROM l_sellers s
LEFT JOIN l_items i ON i.seller_id = s.seller_id
LEFT JOIN l_orders o ON o.order_id = i.order_id
GROUP BY 1, 2, 3, 4
