WITH ids(topic, is_new, id) AS (
    SELECT 'orders', false, order_id FROM lake_orders
    UNION ALL SELECT 'orders', true, order_id FROM sent_orders
    UNION ALL SELECT 'order_items', false, order_item_id FROM lake_order_items
    UNION ALL SELECT 'order_items', true, order_item_id FROM sent_order_items
    UNION ALL SELECT 'customers', false, customer_id FROM lake_customers
    UNION ALL SELECT 'customers', true, customer_id FROM sent_customers
    UNION ALL SELECT 'products', false, product_id FROM lake_products
    UNION ALL SELECT 'products', true, product_id FROM sent_products
), sent AS (
    SELECT topic, count(msg_offset) AS messages
    FROM (SELECT DISTINCT topic FROM feed_columns) LEFT JOIN all_messages USING (topic)
    GROUP BY ALL
)
SELECT topic AS table_name, count(*) FILTER (NOT is_new) AS rows_before, messages,
    messages - count(*) FILTER (is_new) AS rejected, count(*) FILTER (is_new) AS appended,
    count(id) AS rows_after, count(DISTINCT id) AS distinct_ids
FROM sent LEFT JOIN ids USING (topic)
GROUP BY topic, messages
