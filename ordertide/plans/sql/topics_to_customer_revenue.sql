SELECT customer_name, city, count(DISTINCT order_id) AS total_orders,
    sum(quantity::BIGINT * price)::BIGINT AS total_revenue
FROM (FROM lake_order_items UNION ALL BY NAME FROM sent_order_items)
JOIN (FROM lake_orders UNION ALL BY NAME FROM sent_orders) USING (order_id)
JOIN (FROM lake_customers UNION ALL BY NAME FROM sent_customers) USING (customer_id)
GROUP BY ALL ORDER BY total_revenue DESC
