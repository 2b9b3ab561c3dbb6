WITH twos AS (
    SELECT order_id, [a.product_id, b.product_id] AS ids
    FROM basket_items AS a JOIN basket_items AS b USING (order_id) WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 20
), threes AS (
    SELECT order_id, list_append(twos.ids, product_id) AS ids
    FROM twos JOIN basket_items USING (order_id) WHERE product_id > twos.ids[2]
    QUALIFY count(*) OVER (PARTITION BY twos.ids, product_id) >= 20
), fours AS (
    SELECT order_id, list_append(threes.ids, product_id) AS ids
    FROM threes JOIN basket_items USING (order_id) WHERE product_id > threes.ids[3]
)
SELECT array_to_string(ids, ',') AS bundle, len(ids)::INT AS bundle_size, count(*) AS shared_orders
FROM (FROM threes UNION ALL FROM fours) GROUP BY ids HAVING count(*) >= 20
