, cp AS (
  SELECT COALESCE(t.product_category_name_english, pr.product_category_name) AS category,
    CAST(ROUND(SUM(i.price), 2) AS DECIMAL(18,2)) AS revenue,
    COUNT(*) AS items_sold
  FROM l_scope s
  JOIN l_items i ON i.order_id = s.order_id
  JOIN l_products pr ON pr.product_id = i.product_id
  LEFT JOIN l_translation t ON t.product_category_name = pr.product_category_name
  GROUP BY 1
)
SELECT CAST(COUNT(*) AS BIGINT) AS total_categories,
  CAST(SUM(items_sold) AS BIGINT) AS total_items,
  CAST(SUM(revenue) AS DECIMAL(18,2)) AS total_product_revenue,
  (SELECT category FROM cp ORDER BY revenue DESC, category LIMIT 1) AS top_category
FROM cp HAVING COUNT(*) > 0
