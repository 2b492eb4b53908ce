, p AS (SELECT * FROM (SELECT DISTINCT * FROM products))
SELECT 'product_name_length' AS "column", CAST(median(product_name_lenght) FILTER (WHERE NOT isnan(product_name_lenght)) AS DOUBLE) AS median,
  CAST(COUNT(*) FILTER (WHERE product_name_lenght IS NULL OR isnan(product_name_lenght)) AS BIGINT) AS filled FROM p
UNION ALL SELECT 'product_description_length', median(product_description_lenght) FILTER (WHERE NOT isnan(product_description_lenght)), COUNT(*) FILTER (WHERE product_description_lenght IS NULL OR isnan(product_description_lenght)) FROM p
UNION ALL SELECT 'product_photos_qty', median(product_photos_qty) FILTER (WHERE NOT isnan(product_photos_qty)), COUNT(*) FILTER (WHERE product_photos_qty IS NULL OR isnan(product_photos_qty)) FROM p
UNION ALL SELECT 'product_weight_g', median(product_weight_g) FILTER (WHERE NOT isnan(product_weight_g)), COUNT(*) FILTER (WHERE product_weight_g IS NULL OR isnan(product_weight_g)) FROM p
UNION ALL SELECT 'product_length_cm', median(product_length_cm) FILTER (WHERE NOT isnan(product_length_cm)), COUNT(*) FILTER (WHERE product_length_cm IS NULL OR isnan(product_length_cm)) FROM p
UNION ALL SELECT 'product_height_cm', median(product_height_cm) FILTER (WHERE NOT isnan(product_height_cm)), COUNT(*) FILTER (WHERE product_height_cm IS NULL OR isnan(product_height_cm)) FROM p
UNION ALL SELECT 'product_width_cm', median(product_width_cm) FILTER (WHERE NOT isnan(product_width_cm)), COUNT(*) FILTER (WHERE product_width_cm IS NULL OR isnan(product_width_cm)) FROM p
