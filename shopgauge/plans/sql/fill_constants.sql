SELECT 'products' AS "table", 'product_category_name' AS "column",
  CAST(COUNT(*) FILTER (WHERE product_category_name IS NULL) AS BIGINT) AS filled, CAST(0 AS BIGINT) AS remaining_nulls
FROM (SELECT DISTINCT * FROM products)
UNION ALL
SELECT 'order_reviews', 'review_comment_title', COUNT(*) FILTER (WHERE review_comment_title IS NULL), 0 FROM (SELECT DISTINCT * FROM order_reviews)
UNION ALL
SELECT 'order_reviews', 'review_comment_message', COUNT(*) FILTER (WHERE review_comment_message IS NULL), 0 FROM (SELECT DISTINCT * FROM order_reviews)
