SELECT provider_id, order_created_date,
    count() AS total_placed,
    count() FILTER (order_state = 'delivered') AS delivered,
    count(DISTINCT user_id) FILTER (order_state = 'delivered') AS active_users,
    coalesce(sum(order_gmv) FILTER (order_state = 'delivered'), 0)::DOUBLE AS gmv_local,
    coalesce(sum(total_refunded_amount) FILTER (order_state = 'delivered'), 0)::DOUBLE AS refunded_local
FROM ($corrected_orders)
WHERE provider_id IS NOT NULL AND order_created_date IS NOT NULL
GROUP BY ALL
