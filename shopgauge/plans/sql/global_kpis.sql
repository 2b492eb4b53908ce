, p AS (SELECT SUM(payment_value) AS revenue FROM l_payments),
o AS (SELECT COUNT(DISTINCT order_id) AS orders FROM l_orders),
c AS (SELECT COUNT(DISTINCT customer_unique_id) AS people FROM l_customers),
r AS (SELECT SUM(review_score) AS s, COUNT(review_score) AS n FROM l_reviews)
SELECT CAST(ROUND(p.revenue, 2) AS DECIMAL(18,2)) AS total_revenue,
  CAST(o.orders AS BIGINT) AS total_orders,
  CAST(c.people AS BIGINT) AS total_customers,
  CAST(ROUND(CAST(p.revenue / NULLIF(o.orders, 0) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) AS average_order_value,
  CAST(ROUND(CAST(r.s / NULLIF(r.n, 0) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) AS average_rating
FROM p, o, c, r
