WITH delays AS (
    SELECT published_at::DATE AS publish_day,
        epoch_us(published_at) - epoch_us(order_time) AS delay,
        CASE
            WHEN delay IS NULL THEN 'unreadable'
            WHEN delay < -60_000_000 THEN 'future'
            WHEN delay < 60_000_000 THEN 'on_time'
            WHEN delay < 3_600_000_000 THEN 'under_hour'
            WHEN delay < 86_400_000_000 THEN 'under_day'
            ELSE 'day_or_more'
        END AS band,
        count(*) OVER (PARTITION BY publish_day) AS day_total
    FROM timed_sent_orders
)
SELECT publish_day, band, count(*) AS messages, max(delay) AS max_delay_micros,
    count(*) / max(day_total) AS share_of_day
FROM delays GROUP BY ALL
