, pay AS (
  SELECT order_id, string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type) AS payment_type,
    MAX(payment_installments) AS payment_installments, CAST(SUM(payment_value) AS DECIMAL(18,2)) AS payment_value
  FROM l_payments GROUP BY order_id
),
best AS (
  SELECT order_id, review_id, review_score, review_comment_title, review_comment_message FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY review_score DESC NULLS LAST, review_id,
      review_comment_title, review_comment_message) AS rn
    FROM l_reviews
  ) WHERE rn = 1
)
SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp, o.order_status, o.order_approved_at,
  o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
  i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
  pr.product_category_name, t.product_category_name_english, s.seller_city, s.seller_state,
  pay.payment_type, pay.payment_installments, pay.payment_value,
  best.review_id, best.review_score, best.review_comment_title, best.review_comment_message
FROM l_orders o
JOIN l_customers c ON c.customer_id = o.customer_id
LEFT JOIN l_items i ON i.order_id = o.order_id
LEFT JOIN l_products pr ON pr.product_id = i.product_id
LEFT JOIN l_translation t ON t.product_category_name = pr.product_category_name
LEFT JOIN l_sellers s ON s.seller_id = i.seller_id
LEFT JOIN pay ON pay.order_id = o.order_id
LEFT JOIN best ON best.order_id = o.order_id
ORDER BY c.customer_unique_id NULLS LAST, o.order_id, i.order_item_id NULLS LAST
