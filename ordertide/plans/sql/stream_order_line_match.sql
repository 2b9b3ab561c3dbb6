SELECT o.msg_offset AS order_offset, l.msg_offset AS line_offset, order_id, customer_id, order_date,
    product_id, quantity, quantity::BIGINT * price AS line_value
FROM sent_orders AS o JOIN sent_order_items AS l USING (order_id)
WHERE abs(epoch_us(o.published_at) - epoch_us(l.published_at)) <= 3_600_000_000
