WITH days AS (
    SELECT order_day, count(DISTINCT order_id) AS total_orders,
        coalesce(sum(quantity), 0)::BIGINT AS units_sold,
        coalesce(sum(quantity::BIGINT * price), 0)::BIGINT AS revenue
    FROM (SELECT order_id, min(order_day) AS order_day FROM timed_lake_orders GROUP BY ALL)
    LEFT JOIN lake_order_items USING (order_id)
    WHERE order_day IS NOT NULL GROUP BY ALL
)
SELECT *, revenue / total_orders AS avg_order_value,
    (SELECT sum(revenue) FROM days AS e WHERE d.order_day - e.order_day BETWEEN 0 AND 6)::BIGINT
        AS revenue_7d,
    (SELECT sum(revenue) FROM days AS e WHERE e.order_day <= d.order_day)::BIGINT AS revenue_to_date
FROM days AS d
