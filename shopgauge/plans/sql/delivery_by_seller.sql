, d AS (
  SELECT order_id, date_diff('second', order_purchase_timestamp, order_delivered_customer_date) AS seconds,
    CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS late
  FROM l_scope WHERE order_delivered_customer_date IS NOT NULL
),
pairs AS (SELECT DISTINCT seller_id, order_id FROM l_items)
SELECT p.seller_id,
  CAST(COUNT(DISTINCT d.order_id) AS BIGINT) AS delivered_orders,
  CAST(ROUND(CAST(SUM(d.seconds) / (COUNT(*) * 86400) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) AS average_delivery_days,
  CAST(ROUND(CAST(SUM(d.late) * 100.0 / COUNT(*) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) AS late_delivery_rate
FROM pairs p JOIN d ON d.order_id = p.order_id
GROUP BY 1 ORDER BY average_delivery_days DESC, seller_id
