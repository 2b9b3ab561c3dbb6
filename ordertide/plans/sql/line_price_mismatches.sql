WITH prices AS (
    SELECT product_id, published_at, arg_max(price, msg_offset) AS list_price
    FROM sent_products GROUP BY ALL
)
SELECT msg_offset AS line_offset, order_id, product_id, quantity, price, list_price,
    quantity * (price::BIGINT - list_price) AS value_gap
FROM sent_order_items ASOF JOIN prices USING (product_id, published_at)
WHERE price <> list_price
