WITH cells(topic, field_name, value) AS (
    SELECT 'orders', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM lake_orders) ON COLUMNS(*))
    UNION ALL SELECT 'order_items', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM lake_order_items) ON COLUMNS(*))
    UNION ALL SELECT 'customers', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM lake_customers) ON COLUMNS(*))
    UNION ALL SELECT 'products', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM lake_products) ON COLUMNS(*))
), sized AS (
    SELECT *, IF(bits IS NULL, length(value), TRY_CAST(value AS BIGINT)) AS size,
        IF(bits IS NULL, value IN ('null', ''), value = '0') AS lost
    FROM feed_columns LEFT JOIN cells USING (topic, field_name)
)
SELECT topic AS table_name, field_name AS column_name, count(value) AS row_count,
    count(DISTINCT value) AS distinct_values, count(*) FILTER (lost) AS placeholders,
    min(size) AS smallest, max(size) AS largest
FROM sized GROUP BY ALL
