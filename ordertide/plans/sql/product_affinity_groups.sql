WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner
    FROM product_pairs
    WHERE shared_orders >= 3 AND shared_orders * 10 >= orders_a AND shared_orders * 10 >= orders_b
), reachable(product_id, other) AS (
    SELECT product_id, product_id FROM basket_items
    UNION SELECT r.product_id, partner FROM reachable AS r JOIN links ON links.product_id = r.other
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.product_id = reachable.product_id) AS link_count
FROM reachable GROUP BY product_id
