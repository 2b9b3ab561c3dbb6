WITH initial AS (
    SELECT DISTINCT ON (customer_id) * FROM lake_customers
    ORDER BY customer_id, customer_name DESC, city DESC
), latest AS (
    SELECT DISTINCT ON (customer_id) * FROM sent_customers ORDER BY customer_id, msg_offset DESC
)
SELECT customer_id, coalesce(l.customer_name, i.customer_name) AS customer_name,
    coalesce(l.city, i.city) AS city, msg_offset AS last_offset,
    CASE
        WHEN i.city IS NULL THEN 'inserted'
        WHEN l.customer_name <> i.customer_name OR l.city <> i.city THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM initial AS i FULL JOIN latest AS l USING (customer_id)
