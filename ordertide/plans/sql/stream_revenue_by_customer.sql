SELECT customer_name, city, count(DISTINCT order_id) AS total_orders,
    sum(quantity::BIGINT * price)::BIGINT AS total_revenue
FROM sent_orders JOIN sent_customers USING (customer_id) JOIN sent_order_items USING (order_id)
GROUP BY ALL ORDER BY total_revenue DESC
