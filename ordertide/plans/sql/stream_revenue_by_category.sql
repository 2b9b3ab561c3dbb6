SELECT category, sum(quantity::BIGINT * line.price)::BIGINT AS revenue,
    sum(quantity)::BIGINT AS units_sold
FROM sent_order_items AS line JOIN sent_products USING (product_id)
GROUP BY ALL ORDER BY revenue DESC
