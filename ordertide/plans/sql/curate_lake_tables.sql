WITH graded_customers AS (
    SELECT customer_id AS id, CASE
        WHEN row_number() OVER (PARTITION BY customer_id, customer_name, city) > 1 THEN 'repeat'
        WHEN customer_id = 0 THEN 'lost_id'
        WHEN rank() OVER (PARTITION BY customer_id ORDER BY customer_name DESC, city DESC) > 1
            THEN 'id_conflict'
        ELSE 'clean' END AS outcome
    FROM lake_customers
), graded_products AS (
    SELECT product_id AS id, CASE
        WHEN row_number() OVER (PARTITION BY product_id, product_name, category, price) > 1
            THEN 'repeat'
        WHEN product_id = 0 THEN 'lost_id'
        WHEN rank() OVER (
            PARTITION BY product_id ORDER BY product_name DESC, category DESC, price DESC
        ) > 1 THEN 'id_conflict'
        ELSE 'clean' END AS outcome
    FROM lake_products
), graded_orders AS (
    SELECT order_id AS id, coalesce(fault, CASE
        WHEN count(*) OVER (PARTITION BY order_id, fault) > 1 THEN 'id_conflict'
        WHEN customer_id IN (SELECT id FROM graded_customers WHERE outcome = 'clean') THEN 'clean'
        ELSE 'orphan' END) AS outcome
    FROM (
        SELECT *, CASE
            WHEN row_number() OVER (PARTITION BY order_id, customer_id, order_date) > 1 THEN 'repeat'
            WHEN 0 IN (order_id, customer_id) THEN 'lost_id'
            WHEN order_time IS NULL THEN 'unreadable_date' END AS fault
        FROM timed_lake_orders
    )
), graded_lines AS (
    SELECT order_item_id AS id, CASE
        WHEN row_number() OVER (PARTITION BY order_item_id, order_id, product_id, quantity, price) > 1
            THEN 'repeat'
        WHEN 0 IN (order_item_id, order_id, product_id) THEN 'lost_id'
        WHEN order_id IN (SELECT id FROM graded_orders WHERE outcome = 'clean')
            AND product_id IN (SELECT id FROM graded_products WHERE outcome = 'clean') THEN 'clean'
        ELSE 'orphan' END AS outcome, quantity::BIGINT * price AS worth
    FROM lake_order_items
)
SELECT table_name, outcome, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    sum(worth)::BIGINT AS line_value
FROM (
    SELECT 'order_items' AS table_name, * FROM graded_lines
    UNION ALL SELECT 'orders', *, NULL FROM graded_orders
    UNION ALL SELECT 'customers', *, NULL FROM graded_customers
    UNION ALL SELECT 'products', *, NULL FROM graded_products
)
GROUP BY ALL
