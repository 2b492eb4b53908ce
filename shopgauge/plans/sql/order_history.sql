SELECT c.customer_unique_id, o.order_id, CAST(o.order_purchase_timestamp AS DATE) AS order_date, o.order_status,
  CAST(COALESCE(SUM(p.payment_value), 0) AS DECIMAL(18,2)) AS payment_value,
  string_agg(DISTINCT p.payment_type, ', ' ORDER BY p.payment_type) AS payment_type,
  MAX(r.review_score) AS review_score
FROM l_orders o JOIN l_customers c ON c.customer_id = o.customer_id
LEFT JOIN l_payments p ON p.order_id = o.order_id
LEFT JOIN l_reviews r ON r.order_id = o.order_id
GROUP BY c.customer_unique_id, o.order_id, o.order_purchase_timestamp, o.order_status
ORDER BY c.customer_unique_id, o.order_purchase_timestamp DESC NULLS LAST, o.order_id
