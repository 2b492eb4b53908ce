SELECT 'customers' AS "table", 'customer_id' AS key_columns,
  CAST((SELECT COUNT(*) FROM (SELECT customer_id FROM l_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS duplicated_keys,
  CAST((SELECT COUNT(*) FROM l_customers WHERE customer_id IS NULL) AS BIGINT) AS null_keys
UNION ALL SELECT 'products', 'product_id',
  (SELECT COUNT(*) FROM (SELECT product_id FROM l_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)),
  (SELECT COUNT(*) FROM l_products WHERE product_id IS NULL)
UNION ALL SELECT 'sellers', 'seller_id',
  (SELECT COUNT(*) FROM (SELECT seller_id FROM l_sellers WHERE seller_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)),
  (SELECT COUNT(*) FROM l_sellers WHERE seller_id IS NULL)
UNION ALL SELECT 'order_items', 'order_id,order_item_id',
  (SELECT COUNT(*) FROM (SELECT order_id, order_item_id FROM l_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) > 1)),
  (SELECT COUNT(*) FROM l_items WHERE order_id IS NULL OR order_item_id IS NULL)
UNION ALL SELECT 'reviews', 'review_id,order_id',
  (SELECT COUNT(*) FROM (SELECT review_id, order_id FROM l_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) > 1)),
  (SELECT COUNT(*) FROM l_reviews WHERE review_id IS NULL OR order_id IS NULL)
UNION ALL SELECT 'payments', 'payment_id', 0, 0
