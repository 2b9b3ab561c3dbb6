WITH lines AS (
    SELECT 'revenue_by_customer' AS report_name, quantity::BIGINT * price AS value,
        (SELECT count(*) FROM lake_orders AS o JOIN lake_customers USING (customer_id)
            WHERE o.order_id = l.order_id) AS matches
    FROM lake_order_items AS l
    UNION ALL SELECT 'revenue_by_category', quantity::BIGINT * price,
        (SELECT count(*) FROM lake_products AS p WHERE p.product_id = l.product_id)
    FROM lake_order_items AS l
)
SELECT report_name, coalesce(sum(value), 0)::BIGINT AS base_revenue,
    count(*) FILTER (matches = 0) AS lost_lines,
    coalesce(sum(value) FILTER (matches = 0), 0)::BIGINT AS lost_revenue,
    count(*) FILTER (matches > 1) AS multiplied_lines,
    coalesce(sum(value * (matches - 1)) FILTER (matches > 1), 0)::BIGINT AS added_revenue,
    coalesce(sum(value * matches), 0)::BIGINT AS reported_revenue
FROM (VALUES ('revenue_by_customer'), ('revenue_by_category')) AS reports(report_name)
LEFT JOIN lines USING (report_name)
GROUP BY ALL
