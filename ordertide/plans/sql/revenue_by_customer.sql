SELECT customer_name, city, count(DISTINCT order_id) AS total_orders,
    sum(quantity::BIGINT * price)::BIGINT AS total_revenue
FROM lake_order_items JOIN lake_orders USING (order_id) JOIN lake_customers USING (customer_id)
GROUP BY ALL ORDER BY total_revenue DESC
