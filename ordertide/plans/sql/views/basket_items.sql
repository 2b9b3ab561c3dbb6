SELECT DISTINCT order_id, product_id FROM lake_order_items
WHERE quantity > 0 AND order_id <> 0 AND product_id <> 0
