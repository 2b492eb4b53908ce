, paid AS (SELECT s.* FROM l_scope s WHERE EXISTS (SELECT 1 FROM l_payments p WHERE p.order_id = s.order_id)),
k AS (
  SELECT SUM(p.payment_value) AS revenue,
    COUNT(DISTINCT s.order_id) AS orders,
    COUNT(DISTINCT s.customer_unique_id) AS people,
    SUM(r.review_score) AS score_sum, COUNT(r.review_score) AS score_n
  FROM paid s JOIN l_payments p ON p.order_id = s.order_id LEFT JOIN l_reviews r ON r.order_id = s.order_id
)
SELECT CAST(COALESCE(ROUND(revenue, 2), 0) AS DECIMAL(18,2)) AS total_revenue,
  CAST(orders AS BIGINT) AS total_orders,
  CAST(people AS BIGINT) AS total_customers,
  CAST(COALESCE(ROUND(CAST(revenue / NULLIF(orders, 0) AS DECIMAL(38,12)), 2), 0) AS DECIMAL(18,2)) AS average_order_value,
  CAST(COALESCE(ROUND(CAST(score_sum / NULLIF(score_n, 0) AS DECIMAL(38,12)), 2), 0) AS DECIMAL(18,2)) AS average_rating
FROM k
