FROM orders_fact WHERE order_state = 'delivered' AND user_id IS NOT NULL AND order_created_date IS NOT NULL
