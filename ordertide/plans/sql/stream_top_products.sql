SELECT product_name, category, sum(quantity)::BIGINT AS units_sold,
    sum(quantity::BIGINT * line.price)::BIGINT AS revenue
FROM sent_order_items AS line JOIN lake_products USING (product_id)
GROUP BY ALL ORDER BY units_sold DESC
