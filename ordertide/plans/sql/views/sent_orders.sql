SELECT msg_offset, published_at,
    max(stored_int) FILTER (field_name = 'order_id') AS order_id,
    max(stored_int) FILTER (field_name = 'customer_id') AS customer_id,
    max(stored_text) FILTER (field_name = 'order_date') AS order_date
FROM decoded_fields WHERE topic = 'orders' GROUP BY ALL
