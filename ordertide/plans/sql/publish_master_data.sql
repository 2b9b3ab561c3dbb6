SELECT 'customers' AS topic,
    printf('{"customer_id": %d, "customer_name": %s, "city": %s}', customer_id, a.spelled, b.spelled)
        AS payload
FROM lake_customers
JOIN json_strings AS a ON a.text = customer_name JOIN json_strings AS b ON b.text = city
UNION ALL
SELECT 'products',
    printf('{"product_id": %d, "product_name": %s, "category": %s, "price": %d}',
        product_id, a.spelled, b.spelled, price)
FROM lake_products
JOIN json_strings AS a ON a.text = product_name JOIN json_strings AS b ON b.text = category
