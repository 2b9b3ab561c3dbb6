SELECT 'line_without_order' AS problem, order_id AS id_value, count(*) AS row_count,
    sum(quantity::BIGINT * price)::BIGINT AS line_value
FROM lake_order_items ANTI JOIN lake_orders USING (order_id) GROUP BY ALL
UNION ALL
SELECT 'line_without_product', product_id, count(*), sum(quantity::BIGINT * price)::BIGINT
FROM lake_order_items ANTI JOIN lake_products USING (product_id) GROUP BY ALL
UNION ALL SELECT 'order_without_customer', customer_id, count(*), NULL
FROM lake_orders ANTI JOIN lake_customers USING (customer_id) GROUP BY ALL
UNION ALL SELECT 'order_without_line', order_id, count(*), NULL
FROM lake_orders ANTI JOIN lake_order_items USING (order_id) GROUP BY ALL
