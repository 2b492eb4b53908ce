, sc AS (
  SELECT *,
    CAST(NTILE(5) OVER (ORDER BY last_purchase_date ASC NULLS LAST, customer_unique_id) AS INTEGER) AS recency_score,
    CAST(NTILE(5) OVER (ORDER BY frequency, customer_unique_id) AS INTEGER) AS frequency_score,
    CAST(NTILE(5) OVER (ORDER BY monetary, customer_unique_id) AS INTEGER) AS monetary_score
  FROM l_rfm_metrics
)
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
FROM sc ORDER BY monetary DESC, customer_unique_id
