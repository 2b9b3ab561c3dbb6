SELECT customer_name, city, count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_items, sum(quantity::BIGINT * price)::BIGINT AS total_spent
FROM lake_customers
LEFT JOIN lake_orders USING (customer_id) LEFT JOIN lake_order_items USING (order_id)
GROUP BY ALL ORDER BY total_spent DESC NULLS LAST
