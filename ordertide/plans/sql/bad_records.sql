SELECT topic, msg_offset,
    CASE
        WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
        WHEN members IS NULL THEN 'malformed'
        ELSE 'missing_field'
    END AS reason,
    'Bad '
        || CASE topic
            WHEN 'orders' THEN 'Orders' WHEN 'order_items' THEN 'Items'
            WHEN 'customers' THEN 'Customers' ELSE 'Products'
        END
        || ' JSON: ' || coalesce(payload, 'null') AS log_line
FROM message_members ANTI JOIN decoded_fields USING (topic, msg_offset)
