SELECT o.order_id FROM l_orders o
WHERE EXISTS (SELECT 1 FROM l_payments p WHERE p.order_id = o.order_id AND p.payment_type = 'voucher')
