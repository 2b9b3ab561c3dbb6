WITH days AS (
    SELECT order_id, min(order_day) AS order_day
    FROM (FROM timed_lake_orders UNION ALL BY NAME FROM timed_sent_orders)
    WHERE order_day IS NOT NULL GROUP BY ALL
)
SELECT order_day, count(DISTINCT order_id) AS total_orders,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    coalesce(sum(quantity::BIGINT * price), 0)::BIGINT AS revenue
FROM days LEFT JOIN (FROM lake_order_items UNION ALL BY NAME FROM sent_order_items) USING (order_id)
GROUP BY ALL
