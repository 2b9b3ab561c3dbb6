SELECT order_id, order_date, order_time, date_form FROM timed_lake_orders
