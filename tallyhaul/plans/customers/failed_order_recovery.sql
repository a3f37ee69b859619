SELECT DISTINCT ON (failed.order_id) failed.order_id, failed.user_id, later.order_id AS next_order_id,
    (later.order_created_date - failed.order_created_date)::INT AS days_to_next,
    CASE WHEN later.order_id IS NOT NULL THEN (later.provider_id = failed.provider_id) IS TRUE END AS same_store
FROM orders_fact failed LEFT JOIN ($customer_orders) later
    ON later.user_id = failed.user_id
    AND (later.order_created_date, later.order_id) > (failed.order_created_date, failed.order_id)
    AND later.order_created_date <= failed.order_created_date + 28
WHERE failed.order_state <> 'delivered' AND failed.user_id IS NOT NULL AND failed.order_created_date IS NOT NULL
ORDER BY later.order_created_date, later.order_id
