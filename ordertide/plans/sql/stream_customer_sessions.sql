WITH marked AS (
    SELECT *,
        order_time > INTERVAL 30 MINUTE
            + lag(order_time) OVER (PARTITION BY customer_id ORDER BY order_time) AS begins
    FROM timed_sent_orders WHERE order_time IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (begins) OVER (PARTITION BY customer_id ORDER BY order_time) AS session
    FROM marked
)
SELECT customer_id, min(order_time) AS session_start, max(order_time) AS session_end,
    count(DISTINCT order_id) AS total_orders
FROM numbered GROUP BY customer_id, session
