SELECT product_id, product_name, category, price FROM sent_products
