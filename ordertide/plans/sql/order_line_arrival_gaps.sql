WITH nearest AS (
    SELECT epoch_us(l.published_at) - epoch_us(o.published_at) AS delay, abs(delay) AS gap
    FROM sent_order_items AS l LEFT JOIN sent_orders AS o USING (order_id)
    QUALIFY 1 = row_number() OVER (PARTITION BY l.msg_offset ORDER BY gap, delay DESC)
)
SELECT CASE WHEN delay IS NULL THEN 'no_order' WHEN delay < 0 THEN 'line_first'
        ELSE 'order_first' END AS arrival,
    CASE WHEN gap < 60e6 THEN 'under_minute' WHEN gap < 3600e6 THEN 'under_hour'
        WHEN gap < 86400e6 THEN 'under_day' WHEN gap IS NOT NULL THEN 'day_or_more' END AS band,
    count(*) AS line_count, max(gap) AS max_gap_micros
FROM nearest GROUP BY ALL
