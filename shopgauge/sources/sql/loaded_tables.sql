-- The loaded tables over the raw exports: exact copies dropped, timestamps
-- parsed ('YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD', anything else null), money
-- as DECIMAL(18,2), text defaults filled, product measure names corrected.
WITH
l_customers AS (SELECT DISTINCT * FROM customers),
l_orders AS (
  SELECT order_id, customer_id, order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN TRY_CAST(order_purchase_timestamp AS TIMESTAMP) END AS order_purchase_timestamp,
    CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN TRY_CAST(order_approved_at AS TIMESTAMP) END AS order_approved_at,
    CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) END AS order_delivered_carrier_date,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN TRY_CAST(order_delivered_customer_date AS TIMESTAMP) END AS order_delivered_customer_date,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) END AS order_estimated_delivery_date
  FROM (SELECT DISTINCT * FROM shop_orders)
),
l_items AS (
  SELECT order_id, order_item_id, product_id, seller_id,
    CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN TRY_CAST(shipping_limit_date AS TIMESTAMP) END AS shipping_limit_date,
    CAST(price AS DECIMAL(18,2)) AS price,
    CAST(freight_value AS DECIMAL(18,2)) AS freight_value
  FROM (SELECT DISTINCT * FROM order_items)
),
l_payments AS (
  SELECT order_id, payment_sequential, payment_type, payment_installments,
    CAST(payment_value AS DECIMAL(18,2)) AS payment_value
  FROM (SELECT DISTINCT * FROM order_payments)
),
l_reviews AS (
  SELECT review_id, order_id, review_score,
    COALESCE(review_comment_title, 'No Title') AS review_comment_title,
    COALESCE(review_comment_message, 'No Review') AS review_comment_message,
    CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN TRY_CAST(review_creation_date AS TIMESTAMP) END AS review_creation_date,
    CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN TRY_CAST(review_answer_timestamp AS TIMESTAMP) END AS review_answer_timestamp
  FROM (SELECT DISTINCT * FROM order_reviews)
),
l_products AS (
  SELECT product_id, COALESCE(product_category_name, 'Unknown') AS product_category_name,
    product_name_lenght AS product_name_length, product_description_lenght AS product_description_length,
    product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
  FROM (SELECT DISTINCT * FROM products)
),
l_sellers AS (SELECT * FROM sellers),
l_translation AS (SELECT * FROM category_translation),
-- Lifetime RFM segments over all people, shared by several reports.
l_rfm_metrics AS (
  SELECT c.customer_unique_id,
    CAST(MAX(o.order_purchase_timestamp) AS DATE) AS last_purchase_date,
    CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS frequency,
    CAST(ROUND(SUM(p.payment_value), 2) AS DECIMAL(18,2)) AS monetary
  FROM l_orders o
  JOIN l_customers c ON c.customer_id = o.customer_id
  JOIN l_payments p ON p.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL
  GROUP BY c.customer_unique_id
),
l_rfm_scores AS (
  SELECT *,
    CAST(NTILE(5) OVER (ORDER BY last_purchase_date DESC NULLS FIRST, customer_unique_id) AS INTEGER) AS recency_score,
    CAST(NTILE(5) OVER (ORDER BY frequency, customer_unique_id) AS INTEGER) AS frequency_score,
    CAST(NTILE(5) OVER (ORDER BY monetary, customer_unique_id) AS INTEGER) AS monetary_score
  FROM l_rfm_metrics
),
l_rfm_segments AS (
  SELECT *,
    CAST(recency_score + frequency_score + monetary_score AS INTEGER) AS rfm_total_score,
    CASE
      WHEN recency_score >= 4 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'Champions'
      WHEN recency_score >= 3 AND frequency_score >= 3 AND monetary_score >= 3 THEN 'Loyal Customers'
      WHEN recency_score >= 4 AND frequency_score <= 2 THEN 'Potential Loyalists'
      WHEN recency_score <= 2 AND frequency_score >= 3 AND monetary_score >= 3 THEN 'At Risk'
      WHEN recency_score <= 2 AND frequency_score <= 2 AND monetary_score <= 2 THEN 'Hibernating'
      ELSE 'Needs Attention'
    END AS customer_segment
  FROM l_rfm_scores
),
-- Delivered orders with a purchase time and a customer record: the dashboard scope.
l_scope AS (
  SELECT o.*, c.customer_unique_id, c.customer_state
  FROM l_orders o JOIN l_customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
)
