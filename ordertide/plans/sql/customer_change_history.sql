WITH marked AS (
    SELECT *, customer_name IS DISTINCT FROM lag(customer_name) OVER in_order
        OR city IS DISTINCT FROM lag(city) OVER in_order AS begins
    FROM sent_customers
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY published_at, msg_offset)
), numbered AS (
    SELECT *, (sum(begins::INT) OVER in_order)::BIGINT AS version_number
    FROM marked
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY published_at, msg_offset)
)
SELECT customer_id, version_number, customer_name, city, min(published_at) AS valid_from,
    lead(min(published_at)) OVER (PARTITION BY customer_id ORDER BY version_number) AS valid_to,
    count(*) AS messages
FROM numbered GROUP BY customer_id, version_number, customer_name, city
