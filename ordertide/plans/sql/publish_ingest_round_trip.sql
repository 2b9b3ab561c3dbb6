SELECT customer_id, customer_name, city FROM lake_customers
