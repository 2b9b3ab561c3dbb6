SELECT customer_id, customer_name, city FROM sent_customers
