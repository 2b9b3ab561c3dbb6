-- Every text of the lake as an ASCII-only JSON string.
WITH texts(text) AS (
    SELECT order_date FROM lake_orders
    UNION SELECT unnest([customer_name, city]) FROM lake_customers
    UNION SELECT unnest([product_name, category]) FROM lake_products
)
SELECT text, '"' || coalesce(array_to_string([
    CASE
        WHEN code IN (34, 92) THEN '\' || chr(code)
        WHEN code BETWEEN 32 AND 126 THEN chr(code)
        WHEN code = 8 THEN '\b' WHEN code = 9 THEN '\t' WHEN code = 10 THEN '\n'
        WHEN code = 12 THEN '\f' WHEN code = 13 THEN '\r'
        WHEN code < 65536 THEN printf('\u%04x', code)
        ELSE printf('\u%04x\u%04x', 55296 + (code - 65536) // 1024, 56320 + code % 1024)
    END
    FOR code IN [unicode(letter) FOR letter IN regexp_extract_all(text, '(?s).')]
], ''), '') || '"' AS spelled
FROM texts
