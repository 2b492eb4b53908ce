SELECT pr.product_category_name,
  CAST(COUNT(*) AS BIGINT) AS products_sold,
  CAST(ROUND(SUM(i.price), 2) AS DECIMAL(18,2)) AS total_sales
FROM l_items i JOIN l_products pr ON pr.product_id = i.product_id
GROUP BY 1 ORDER BY total_sales DESC, product_category_name LIMIT 10
