, k AS (SELECT customer_segment, CAST(ROUND(SUM(monetary), 2) AS DECIMAL(18,2)) AS total_revenue FROM l_rfm_segments GROUP BY customer_segment),
t AS (SELECT SUM(total_revenue) AS all_revenue FROM k)
SELECT k.customer_segment,
  CAST(COALESCE(CAST(k.total_revenue AS DOUBLE) * 100 / NULLIF(CAST(t.all_revenue AS DOUBLE), 0), 0) AS DOUBLE) AS share
FROM k, t
ORDER BY k.total_revenue DESC, k.customer_segment LIMIT 1
