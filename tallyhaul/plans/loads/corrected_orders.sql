SELECT * EXCLUDE (change_id, changed_at, is_deleted), change_id AS last_change_id
FROM (FROM orders_fact UNION ALL BY NAME FROM order_changes)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND is_deleted IS NOT TRUE
