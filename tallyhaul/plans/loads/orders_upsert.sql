SELECT order_id, provider_id, order_created_date, order_state, order_gmv, total_refunded_amount, last_change_id
FROM ($corrected_orders)
