, hits AS (
  SELECT DISTINCT * FROM (
    SELECT 1 AS b, 'Customer' AS matched_type, customer_unique_id AS matched_id, customer_unique_id,
      CAST(NULL AS VARCHAR) AS order_id, CAST(NULL AS VARCHAR) AS product_id, CAST(NULL AS VARCHAR) AS seller_id
    FROM l_customers WHERE customer_unique_id ILIKE '%ab1%'
    UNION ALL
    SELECT 2, 'Customer ID', customer_id, customer_unique_id, NULL, NULL, NULL
    FROM l_customers WHERE customer_id ILIKE '%ab1%'
    UNION ALL
    SELECT 3, 'Order', o.order_id, c.customer_unique_id, o.order_id, NULL, NULL
    FROM l_orders o JOIN l_customers c ON c.customer_id = o.customer_id WHERE o.order_id ILIKE '%ab1%'
    UNION ALL
    SELECT 4, 'Product', i.product_id, c.customer_unique_id, o.order_id, i.product_id, NULL
    FROM l_items i JOIN l_orders o ON o.order_id = i.order_id JOIN l_customers c ON c.customer_id = o.customer_id
    WHERE i.product_id ILIKE '%ab1%'
    UNION ALL
    SELECT 5, 'Seller', seller_id, NULL, NULL, NULL, seller_id FROM l_sellers WHERE seller_id ILIKE '%ab1%'
  )
)
SELECT matched_type, matched_id, customer_unique_id, order_id, product_id, seller_id FROM hits
ORDER BY b, matched_id, order_id NULLS LAST, customer_unique_id NULLS LAST LIMIT 50
