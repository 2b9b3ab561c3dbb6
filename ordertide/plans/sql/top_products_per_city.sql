WITH sales AS (
    SELECT city, product_id, sum(quantity)::BIGINT AS units_sold,
        sum(quantity::BIGINT * price)::BIGINT AS revenue
    FROM (SELECT DISTINCT order_id, city FROM lake_orders JOIN lake_customers USING (customer_id))
    JOIN lake_order_items USING (order_id)
    GROUP BY ALL
)
SELECT city, (row_number() OVER best_first)::INT AS sales_rank, product_id, units_sold, revenue
FROM sales
WINDOW best_first AS (PARTITION BY city ORDER BY units_sold DESC, revenue DESC, product_id)
QUALIFY sales_rank <= 10
