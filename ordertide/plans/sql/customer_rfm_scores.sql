WITH buyers AS (
    SELECT customer_id, (DATE '2025-07-06' - max(order_day))::INT AS recency_days,
        count(DISTINCT order_id) AS total_orders,
        coalesce(sum(quantity::BIGINT * price), 0)::BIGINT AS total_spent
    FROM (
        SELECT DISTINCT ON (order_id) * FROM timed_lake_orders WHERE order_day <= '2025-07-06'
        ORDER BY order_id, order_time, customer_id
    ) LEFT JOIN lake_order_items USING (order_id)
    GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY -recency_days) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INT AS spending_score
FROM buyers
