SELECT 'orders' AS table_name, order_id AS id_value, count(*) AS row_count,
    count(DISTINCT t) AS variants
FROM lake_orders AS t GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'order_items', order_item_id, count(*), count(DISTINCT t)
FROM lake_order_items AS t GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'customers', customer_id, count(*), count(DISTINCT t)
FROM lake_customers AS t GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'products', product_id, count(*), count(DISTINCT t)
FROM lake_products AS t GROUP BY ALL HAVING count(*) > 1
