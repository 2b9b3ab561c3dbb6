SELECT date_trunc('minute', order_time) AS order_minute, count(*) AS order_count
FROM timed_lake_orders GROUP BY ALL ORDER BY order_minute NULLS LAST
