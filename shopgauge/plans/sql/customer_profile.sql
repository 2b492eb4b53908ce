, rep AS (
  SELECT customer_unique_id, customer_id, customer_city, customer_state FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_unique_id ORDER BY customer_id) AS rn
    FROM l_customers WHERE customer_unique_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT s.customer_unique_id, rep.customer_id, rep.customer_city, rep.customer_state, s.customer_segment,
  s.monetary, s.frequency, s.rfm_total_score, s.last_purchase_date, s.recency_score, s.frequency_score, s.monetary_score
FROM l_rfm_segments s JOIN rep ON rep.customer_unique_id = s.customer_unique_id
