SELECT order_item_id, order_id, product_id, quantity, price, min(msg_offset) AS first_offset
FROM sent_order_items
ANTI JOIN lake_order_items USING (order_item_id, order_id, product_id, quantity, price)
GROUP BY ALL
