SELECT order_id, review_id, review_score, review_comment_title, review_comment_message FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY review_score DESC NULLS LAST, review_id,
    review_comment_title, review_comment_message) AS rn
  FROM l_reviews
) WHERE rn = 1
