SELECT user_id,
    first(order_id ORDER BY order_created_date, order_id) AS first_order_id,
    min(order_created_date) AS first_order_date,
    count() FILTER (is_first_delivery_order) AS flagged_orders,
    CASE
        WHEN flagged_orders = 0 THEN 'unflagged'
        WHEN flagged_orders > 1 THEN 'repeated'
        WHEN max(order_id) FILTER (is_first_delivery_order) <> first_order_id THEN 'misplaced'
    END AS finding
FROM ($customer_orders)
GROUP BY user_id
HAVING finding IS NOT NULL
