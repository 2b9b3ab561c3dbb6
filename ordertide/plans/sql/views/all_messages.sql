SELECT 'orders' AS topic, * FROM topic_orders
UNION ALL SELECT 'order_items', * FROM topic_order_items
UNION ALL SELECT 'customers', * FROM topic_customers
UNION ALL SELECT 'products', * FROM topic_products
