SELECT msg_offset, published_at,
    max(stored_int) FILTER (field_name = 'product_id') AS product_id,
    max(stored_text) FILTER (field_name = 'product_name') AS product_name,
    max(stored_text) FILTER (field_name = 'category') AS category,
    (max(stored_int) FILTER (field_name = 'price'))::INT AS price
FROM decoded_fields WHERE topic = 'products' GROUP BY ALL
