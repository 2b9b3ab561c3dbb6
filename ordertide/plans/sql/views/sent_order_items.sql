SELECT msg_offset, published_at,
    max(stored_int) FILTER (field_name = 'order_item_id') AS order_item_id,
    max(stored_int) FILTER (field_name = 'order_id') AS order_id,
    max(stored_int) FILTER (field_name = 'product_id') AS product_id,
    (max(stored_int) FILTER (field_name = 'quantity'))::INT AS quantity,
    (max(stored_int) FILTER (field_name = 'price'))::INT AS price
FROM decoded_fields WHERE topic = 'order_items' GROUP BY ALL
