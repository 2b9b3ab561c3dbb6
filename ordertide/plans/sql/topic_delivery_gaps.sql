WITH messages(topic, msg_offset, published_at, held) AS (
    SELECT 'orders', msg_offset, published_at, held FROM sent_orders
    NATURAL LEFT JOIN (SELECT DISTINCT *, true AS held FROM lake_orders)
    UNION ALL
    SELECT 'order_items', msg_offset, published_at, held FROM sent_order_items
    NATURAL LEFT JOIN (SELECT DISTINCT *, true AS held FROM lake_order_items)
    UNION ALL
    SELECT 'customers', msg_offset, published_at, held FROM sent_customers
    NATURAL LEFT JOIN (SELECT DISTINCT *, true AS held FROM lake_customers)
    UNION ALL
    SELECT 'products', msg_offset, published_at, held FROM sent_products
    NATURAL LEFT JOIN (SELECT DISTINCT *, true AS held FROM lake_products)
)
SELECT topic, published_at::DATE AS publish_day, count(*) AS accepted,
    count(*) FILTER (held IS NULL) AS missing,
    min(msg_offset) FILTER (held IS NULL) AS first_missing_offset
FROM messages GROUP BY ALL
