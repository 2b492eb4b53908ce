SELECT 'order_items' AS "table", 'price' AS "column", CAST(COUNT(price) AS BIGINT) AS non_null, CAST(SUM(price) AS DECIMAL(38,2)) AS total FROM l_items
UNION ALL SELECT 'order_items', 'freight_value', COUNT(freight_value), SUM(freight_value) FROM l_items
UNION ALL SELECT 'order_payments', 'payment_value', COUNT(payment_value), SUM(payment_value) FROM l_payments
