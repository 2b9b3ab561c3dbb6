SELECT 'orders' AS topic,
    printf('{"order_id": %d, "customer_id": %d, "order_date": %s}', order_id, customer_id, spelled)
        AS payload
FROM lake_orders JOIN json_strings ON text = order_date
UNION ALL
SELECT 'order_items',
    printf('{"order_item_id": %d, "order_id": %d, "product_id": %d, "quantity": %d, "price": %d}',
        order_item_id, order_id, product_id, quantity, price)
FROM lake_order_items
