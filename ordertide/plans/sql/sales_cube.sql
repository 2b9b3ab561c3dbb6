SELECT grouping(order_month, city, category)::INT AS rollup_level, order_month, city, category,
    count(DISTINCT order_id) AS total_orders, sum(quantity)::BIGINT AS units_sold,
    sum(line_value)::BIGINT AS revenue
FROM (SELECT *, date_trunc('month', order_time)::DATE AS order_month FROM line_facts)
GROUP BY CUBE (order_month, city, category) HAVING count(*) > 0
