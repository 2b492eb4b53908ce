, active AS (
  SELECT DISTINCT c.customer_unique_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
  FROM l_orders o JOIN l_customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
),
cohorts AS (SELECT customer_unique_id, MIN(month) AS cohort_month FROM active GROUP BY 1),
counts AS (
  SELECT k.cohort_month, CAST(date_diff('month', k.cohort_month, a.month) AS INTEGER) AS month_offset,
    COUNT(*) AS active_customers
  FROM active a JOIN cohorts k ON k.customer_unique_id = a.customer_unique_id
  GROUP BY 1, 2
),
sizes AS (SELECT cohort_month, active_customers AS cohort_size FROM counts WHERE month_offset = 0)
SELECT c.cohort_month, c.month_offset, CAST(s.cohort_size AS BIGINT) AS cohort_size,
  CAST(c.active_customers AS BIGINT) AS active_customers,
  CAST(ROUND(CAST(c.active_customers * 100.0 / s.cohort_size AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) AS retention_rate
FROM counts c JOIN sizes s ON s.cohort_month = c.cohort_month
ORDER BY 1, 2
