SELECT *, count(*) AS copies FROM lake_order_items GROUP BY ALL
