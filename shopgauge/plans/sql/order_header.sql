, pay AS (SELECT order_id, SUM(payment_value) AS v FROM l_payments GROUP BY 1),
it AS (SELECT order_id, COUNT(DISTINCT order_item_id) AS n FROM l_items GROUP BY 1)
SELECT o.order_id, CAST(o.order_purchase_timestamp AS DATE) AS order_date,
  CASE WHEN o.order_status IS NULL THEN NULL ELSE
    array_to_string(list_transform(regexp_split_to_array(lower(o.order_status), ''),
      lambda ch, i: CASE WHEN i = 1 OR NOT regexp_full_match(substr(lower(o.order_status), i - 1, 1), '\p{L}') THEN upper(ch) ELSE ch END), '')
  END AS order_status,
  CAST(COALESCE(pay.v, 0) AS DECIMAL(18,2)) AS order_value,
  CAST(COALESCE(it.n, 0) AS BIGINT) AS item_count
FROM l_orders o LEFT JOIN pay ON pay.order_id = o.order_id LEFT JOIN it ON it.order_id = o.order_id
