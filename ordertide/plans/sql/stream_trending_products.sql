WITH sales AS (
    SELECT time_bucket(INTERVAL 6 HOUR, published_at) - to_hours(back) AS window_start, product_id,
        sum(quantity)::BIGINT AS units_sold, count(*) AS line_count
    FROM sent_order_items, range(0, 24, 6) AS t(back)
    GROUP BY ALL
)
SELECT window_start, (row_number() OVER best_first)::INT AS sales_rank,
    product_id, units_sold, line_count
FROM sales
WINDOW best_first AS (PARTITION BY window_start ORDER BY units_sold DESC, product_id)
QUALIFY sales_rank <= 5
