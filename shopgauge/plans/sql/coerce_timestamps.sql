SELECT order_id,
  CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN TRY_CAST(order_purchase_timestamp AS TIMESTAMP) END AS order_purchase_timestamp,
  CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN TRY_CAST(order_approved_at AS TIMESTAMP) END AS order_approved_at,
  CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) END AS order_delivered_carrier_date,
  CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN TRY_CAST(order_delivered_customer_date AS TIMESTAMP) END AS order_delivered_customer_date,
  CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) END AS order_estimated_delivery_date
FROM shop_orders
