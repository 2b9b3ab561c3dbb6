WITH marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER in_order AS begins
    FROM sent_products
    WINDOW in_order AS (PARTITION BY product_id ORDER BY published_at, msg_offset)
), numbered AS (
    SELECT *, (sum(begins::INT) OVER in_order)::BIGINT AS version_number
    FROM marked
    WINDOW in_order AS (PARTITION BY product_id ORDER BY published_at, msg_offset)
)
SELECT product_id, version_number, price, min(published_at) AS valid_from,
    lead(min(published_at)) OVER (PARTITION BY product_id ORDER BY version_number) AS valid_to,
    count(*) AS messages
FROM numbered GROUP BY product_id, version_number, price
