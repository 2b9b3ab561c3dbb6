SELECT count(*) AS line_count, sum(quantity)::BIGINT AS total_units,
    sum(quantity::BIGINT * price)::BIGINT AS total_revenue
FROM sent_order_items
