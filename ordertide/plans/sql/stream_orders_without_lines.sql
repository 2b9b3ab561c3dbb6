SELECT msg_offset AS order_offset, published_at, order_id, customer_id
FROM sent_orders AS o
WHERE NOT EXISTS (
    SELECT * FROM sent_order_items AS l
    WHERE l.order_id = o.order_id
        AND abs(epoch_us(o.published_at) - epoch_us(l.published_at)) <= 3_600_000_000)
