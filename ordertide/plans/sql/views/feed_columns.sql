-- The required fields of each topic, with the width of those that are integers.
SELECT * FROM (VALUES
    ('orders', 'order_id', 64), ('orders', 'customer_id', 64), ('orders', 'order_date', NULL),
    ('order_items', 'order_item_id', 64), ('order_items', 'order_id', 64),
    ('order_items', 'product_id', 64), ('order_items', 'quantity', 32), ('order_items', 'price', 32),
    ('customers', 'customer_id', 64), ('customers', 'customer_name', NULL),
    ('customers', 'city', NULL),
    ('products', 'product_id', 64), ('products', 'product_name', NULL),
    ('products', 'category', NULL), ('products', 'price', 32)
) AS t(topic, field_name, bits)
