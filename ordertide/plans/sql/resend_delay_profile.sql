WITH sent(topic, published_at, content) AS (
    SELECT 'orders', published_at, json_array(order_id, customer_id, order_date) FROM sent_orders
    UNION ALL
    SELECT 'order_items', published_at,
        json_array(order_item_id, order_id, product_id, quantity, price)
    FROM sent_order_items
    UNION ALL
    SELECT 'customers', published_at, json_array(customer_id, customer_name, city)
    FROM sent_customers
    UNION ALL
    SELECT 'products', published_at, json_array(product_id, product_name, category, price)
    FROM sent_products
), copies AS (
    SELECT topic, epoch_us(published_at) - epoch_us(min(published_at) OVER alike) AS delay
    FROM sent
    WINDOW alike AS (PARTITION BY topic, content ORDER BY published_at)
    QUALIFY row_number() OVER alike > 1
)
SELECT topic,
    CASE WHEN delay < 60e6 THEN 'under_minute' WHEN delay < 3600e6 THEN 'under_hour'
        WHEN delay < 86400e6 THEN 'under_day' ELSE 'day_or_more' END AS band,
    count(*) AS messages, max(delay) AS max_delay_micros
FROM copies GROUP BY ALL
