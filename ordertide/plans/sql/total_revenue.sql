SELECT sum(quantity::BIGINT * price)::BIGINT AS total_revenue FROM lake_order_items
