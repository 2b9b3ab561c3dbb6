WITH catalogue AS (
    SELECT product_id, count(order_id) AS line_count,
        coalesce(sum(quantity::BIGINT * price), 0)::BIGINT AS revenue
    FROM (SELECT DISTINCT product_id FROM lake_products)
    LEFT JOIN lake_order_items USING (product_id)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank,
        sum(greatest(revenue, 0)) OVER best_first AS so_far,
        sum(greatest(revenue, 0)) OVER () AS total
    FROM catalogue WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, line_count, revenue, revenue_rank,
    CASE
        WHEN line_count = 0 THEN 'unsold'
        WHEN revenue > 0 AND (so_far - revenue) * 100 < total * 80 THEN 'A'
        WHEN revenue > 0 AND (so_far - revenue) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS revenue_class,
    so_far / nullif(total, 0) AS cumulative_share
FROM ranked
