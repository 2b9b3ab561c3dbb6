SELECT topic,
    lag(published_at) OVER (PARTITION BY topic ORDER BY published_at) AS silent_from,
    published_at AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) // 1_000_000 AS silent_seconds
FROM all_messages WHERE topic IN ('orders', 'order_items')
QUALIFY silent_until > silent_from + INTERVAL 30 MINUTE
