SELECT msg_offset, published_at,
    max(stored_int) FILTER (field_name = 'customer_id') AS customer_id,
    max(stored_text) FILTER (field_name = 'customer_name') AS customer_name,
    max(stored_text) FILTER (field_name = 'city') AS city
FROM decoded_fields WHERE topic = 'customers' GROUP BY ALL
