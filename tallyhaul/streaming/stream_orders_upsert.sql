SELECT order_id, change_id AS last_change_id, count(DISTINCT change_id) OVER (PARTITION BY order_id) AS change_count,
    is_deleted, provider_id, order_created_date, order_state, order_gmv, total_refunded_amount
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
