WITH by_customer AS (
    SELECT sum(quantity::BIGINT * price) AS spent
    FROM lake_customers
    LEFT JOIN lake_orders USING (customer_id) LEFT JOIN lake_order_items USING (order_id)
    GROUP BY customer_name, city
), by_product AS (
    SELECT category, sum(quantity) AS units, sum(quantity::BIGINT * line.price) AS revenue
    FROM lake_order_items AS line JOIN lake_products USING (product_id)
    GROUP BY product_name, category
), by_minute AS (
    SELECT count(*) AS orders FROM timed_lake_orders GROUP BY date_trunc('minute', order_time)
)
SELECT 'Total Revenue' AS report_label, 1::BIGINT AS result_rows,
    sum(quantity::BIGINT * price)::BIGINT AS measure_total
FROM lake_order_items
UNION ALL SELECT 'Revenue by Customer', count(spent), sum(spent)::BIGINT FROM by_customer
UNION ALL SELECT 'Top Products', count(*), sum(units)::BIGINT FROM by_product
UNION ALL SELECT 'Orders Over Time', count(*), sum(orders)::BIGINT FROM by_minute
UNION ALL
SELECT 'Revenue by Product Category', count(DISTINCT category), sum(revenue)::BIGINT FROM by_product
UNION ALL SELECT 'Customer Order Summary', count(*), sum(spent)::BIGINT FROM by_customer
