SELECT order_item_id, order_id, product_id, quantity, price FROM sent_order_items
