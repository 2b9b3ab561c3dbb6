SELECT order_id, coalesce(order_rows, 0) AS order_rows, customer_id,
    coalesce(line_count, 0) AS line_count, coalesce(product_count, 0) AS product_count,
    total_units, order_value
FROM (
    SELECT order_id, count(*) AS order_rows,
        CASE WHEN count(DISTINCT customer_id) = 1 THEN min(customer_id) END AS customer_id
    FROM lake_orders GROUP BY order_id
) FULL JOIN (
    SELECT order_id, count(*) AS line_count, count(DISTINCT product_id) AS product_count,
        sum(quantity)::BIGINT AS total_units, sum(quantity::BIGINT * price)::BIGINT AS order_value
    FROM lake_order_items GROUP BY order_id
) USING (order_id)
