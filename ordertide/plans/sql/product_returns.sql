WITH per_order AS (
    SELECT product_id, greatest(-sum(quantity), 0) AS unmatched
    FROM lake_order_items GROUP BY product_id, order_id
), per_product AS (
    SELECT product_id, sum(unmatched)::BIGINT AS unmatched_units FROM per_order GROUP BY ALL
)
SELECT product_id,
    count(DISTINCT order_id) FILTER (quantity < 0) AS orders_with_returns,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
    -(sum(quantity) FILTER (quantity < 0))::BIGINT AS units_returned,
    -(sum(quantity::BIGINT * price) FILTER (quantity < 0))::BIGINT AS value_returned,
    unmatched_units,
    units_returned / nullif(units_sold, 0) AS return_rate
FROM lake_order_items JOIN per_product USING (product_id)
GROUP BY product_id, unmatched_units HAVING min(quantity) < 0
