SELECT COALESCE(t.product_category_name_english, pr.product_category_name) AS category,
  CAST(ROUND(SUM(i.price), 2) AS DECIMAL(18,2)) AS revenue,
  CAST(COUNT(DISTINCT i.order_id) AS BIGINT) AS orders,
  CAST(COUNT(*) AS BIGINT) AS items_sold,
  CAST(ROUND(CAST(SUM(i.price) / NULLIF(COUNT(DISTINCT i.order_id), 0) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) AS revenue_per_order
FROM l_scope s
JOIN l_items i ON i.order_id = s.order_id
JOIN l_products pr ON pr.product_id = i.product_id
LEFT JOIN l_translation t ON t.product_category_name = pr.product_category_name
WHERE COALESCE(t.product_category_name_english, pr.product_category_name) IS NOT NULL
GROUP BY 1 ORDER BY revenue DESC, category
