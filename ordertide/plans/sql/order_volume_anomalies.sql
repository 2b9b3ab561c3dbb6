WITH hours AS (
    SELECT order_hour, count(order_id) AS order_count
    FROM range(TIMESTAMP '2025-01-06', TIMESTAMP '2025-07-07', INTERVAL 1 HOUR) AS t(order_hour)
    LEFT JOIN timed_lake_orders ON date_trunc('hour', order_time) = order_hour
    GROUP BY ALL
)
SELECT *,
    median(order_count) OVER (PARTITION BY dayofweek(order_hour), hour(order_hour)) AS usual_count,
    CASE
        WHEN order_count >= 3 * usual_count + 5 THEN 'rush'
        WHEN usual_count >= 5 AND usual_count >= 5 * order_count THEN 'drop'
        ELSE 'normal'
    END AS verdict
FROM hours
