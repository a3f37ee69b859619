WITH events AS (
    SELECT order_id, NULL AS change_id, NULL AS valid_from, false AS is_deleted, orders_fact AS content FROM orders_fact
    UNION ALL
    SELECT DISTINCT order_id, change_id, changed_at, is_deleted, CASE WHEN NOT is_deleted THEN content END
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (change_id, changed_at, is_deleted))) AS content FROM order_changes)),
versions AS (
    FROM events
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST, change_id))
SELECT order_id, row_number() OVER in_turn AS version_no, change_id, valid_from, lead(valid_from) OVER in_turn AS valid_to,
    is_deleted, content.provider_id, content.order_created_date, content.order_state, content.order_gmv,
    content.total_refunded_amount
FROM versions
WINDOW in_turn AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST, change_id)
