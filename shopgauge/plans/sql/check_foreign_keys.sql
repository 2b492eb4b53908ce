SELECT 'fk_payment_order' AS "constraint", CAST(COUNT(*) AS BIGINT) AS orphans FROM l_payments p
  WHERE p.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM l_orders o WHERE o.order_id = p.order_id)
UNION ALL SELECT 'fk_review_order', COUNT(*) FROM l_reviews r
  WHERE r.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM l_orders o WHERE o.order_id = r.order_id)
UNION ALL SELECT 'fk_order', COUNT(*) FROM l_items i
  WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM l_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'fk_product', COUNT(*) FROM l_items i
  WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM l_products p WHERE p.product_id = i.product_id)
UNION ALL SELECT 'fk_seller', COUNT(*) FROM l_items i
  WHERE i.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM l_sellers s WHERE s.seller_id = i.seller_id)
