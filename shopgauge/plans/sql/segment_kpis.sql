, k AS (
  SELECT customer_segment,
    CAST(COUNT(*) AS BIGINT) AS customer_count,
    CAST(ROUND(SUM(monetary), 2) AS DECIMAL(18,2)) AS total_revenue,
    CAST(ROUND(CAST(SUM(monetary) / COUNT(monetary) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) AS average_customer_value,
    CAST(ROUND(CAST(SUM(frequency) / COUNT(frequency) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) AS average_purchase_frequency,
    CAST(ROUND(CAST(SUM(rfm_total_score) / COUNT(rfm_total_score) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) AS average_rfm_score
  FROM l_rfm_segments GROUP BY customer_segment
)
SELECT * FROM k ORDER BY total_revenue DESC, customer_segment
