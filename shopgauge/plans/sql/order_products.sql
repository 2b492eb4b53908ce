, cat AS (
  SELECT pr.product_id, MIN(COALESCE(t.product_category_name_english, 'Unknown')) AS category
  FROM l_products pr LEFT JOIN l_translation t ON t.product_category_name = pr.product_category_name
  GROUP BY 1
)
SELECT i.order_id, i.order_item_id, i.product_id, COALESCE(cat.category, 'Unknown') AS category,
  i.price, i.freight_value, i.seller_id
FROM l_items i LEFT JOIN cat ON cat.product_id = i.product_id
