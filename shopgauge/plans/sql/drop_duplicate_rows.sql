SELECT 'customers' AS "table", CAST((SELECT COUNT(*) FROM customers) AS BIGINT) AS rows_before, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS BIGINT) AS rows_after
UNION ALL SELECT 'shop_orders', (SELECT COUNT(*) FROM shop_orders), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders))
UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM order_items), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items))
UNION ALL SELECT 'order_payments', (SELECT COUNT(*) FROM order_payments), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_payments))
UNION ALL SELECT 'order_reviews', (SELECT COUNT(*) FROM order_reviews), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_reviews))
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products))
