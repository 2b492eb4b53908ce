, d AS (
  SELECT order_id, date_diff('second', order_purchase_timestamp, order_delivered_customer_date) AS seconds,
    CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS late
  FROM l_scope WHERE order_delivered_customer_date IS NOT NULL
),
k AS (SELECT COUNT(DISTINCT order_id) AS orders, SUM(seconds) AS seconds, COUNT(*) AS n, SUM(late) AS late FROM d)
SELECT CAST(orders AS BIGINT) AS delivered_orders,
  CAST(COALESCE(ROUND(CAST(seconds / NULLIF(n * 86400, 0) AS DECIMAL(38,12)), 2), 0) AS DECIMAL(18,2)) AS average_delivery_days,
  CAST(COALESCE(ROUND(CAST(late * 100.0 / NULLIF(n, 0) AS DECIMAL(38,12)), 2), 0) AS DECIMAL(18,2)) AS late_delivery_rate,
  CAST(CASE WHEN n > 0 THEN GREATEST(0, 100 - ROUND(CAST(late * 100.0 / n AS DECIMAL(38,12)), 2)) ELSE 0 END AS DECIMAL(18,2)) AS on_time_rate
FROM k
