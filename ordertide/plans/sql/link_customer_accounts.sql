WITH RECURSIVE cleaned AS (
    SELECT customer_id,
        translate(trim(COLUMNS(['customer_name', 'city']), ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM lake_customers WHERE customer_id <> 0
), links AS (
    SELECT a.customer_id, b.customer_id AS partner
    FROM cleaned AS a JOIN cleaned AS b USING (customer_name, city)
    WHERE customer_name NOT IN ('', 'null') AND city NOT IN ('', 'null')
), reachable(customer_id, other) AS (
    SELECT customer_id, customer_id FROM lake_customers
    UNION SELECT r.customer_id, partner FROM reachable AS r JOIN links ON links.customer_id = r.other
)
SELECT customer_id, min(other) AS person_id, count(*) AS account_count FROM reachable GROUP BY ALL
