SELECT l.msg_offset AS line_offset, order_id, o.msg_offset AS order_offset, customer_id, order_date,
    coalesce(candidates, 0) AS candidate_orders
FROM sent_order_items AS l
LEFT JOIN sent_orders AS o USING (order_id)
LEFT JOIN (
    SELECT order_id, count(DISTINCT (customer_id, order_date)) AS candidates
    FROM sent_orders GROUP BY ALL
) USING (order_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY l.msg_offset
    ORDER BY abs(epoch_us(l.published_at) - epoch_us(o.published_at)), o.msg_offset)
