SELECT l.*, quantity::BIGINT * l.price AS line_value,
    o.customer_id, order_time, customer_name, city, product_name, category
FROM lake_order_items AS l
LEFT JOIN (
    SELECT DISTINCT ON (order_id) * FROM timed_lake_orders
    ORDER BY order_id, order_time NULLS LAST, customer_id
) AS o USING (order_id)
LEFT JOIN (
    SELECT DISTINCT ON (customer_id) * FROM lake_customers
    ORDER BY customer_id, customer_name DESC, city DESC
) USING (customer_id)
LEFT JOIN (
    SELECT DISTINCT ON (product_id) * FROM lake_products
    ORDER BY product_id, product_name DESC, category DESC
) USING (product_id)
