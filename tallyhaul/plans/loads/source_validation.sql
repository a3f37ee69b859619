WITH known_stores AS (SELECT provider_id FROM stores_dim),
known_orders AS (SELECT order_id FROM orders_fact),
counts AS (
    SELECT 'orders_fact' AS table_name, count() AS rows_checked,
        count() FILTER (provider_id IS NULL OR order_created_date IS NULL OR order_state IS NULL) AS missing_key,
        count(provider_id) FILTER (provider_id NOT IN (FROM known_stores)) AS unknown_store,
        count() FILTER (order_gmv < 0) AS negative_gmv,
        count() FILTER (total_refunded_amount > order_gmv) AS refund_above_gmv
    FROM orders_fact
    UNION ALL BY NAME
    SELECT 'stores_dim' AS table_name, count() AS rows_checked,
        count() FILTER (country_code IS NULL OR group_name IS NULL) AS missing_key,
        count() FILTER (alike > 1) AS repeated_key
    FROM (SELECT *, count(provider_id) OVER (PARTITION BY provider_id) AS alike FROM stores_dim)
    UNION ALL BY NAME
    SELECT 'order_resolution' AS table_name, count() AS rows_checked,
        count() FILTER (order_id IS NULL) AS missing_key,
        count(order_id) FILTER (order_id NOT IN (FROM known_orders)) AS unknown_order
    FROM order_resolution
    UNION ALL BY NAME
    SELECT 'store_weekly_metrics' AS table_name, count() AS rows_checked,
        count() FILTER (provider_id IS NULL OR metric_timestamp_local IS NULL) AS missing_key,
        count(provider_id) FILTER (provider_id NOT IN (FROM known_stores)) AS unknown_store,
        count() FILTER (metric_timestamp_local <> date_trunc('week', metric_timestamp_local)) AS off_monday,
        count() FILTER (acceptance_value NOT BETWEEN 0 AND 1 OR active_value NOT BETWEEN 0 AND 1) AS rate_out_of_range
    FROM store_weekly_metrics
    UNION ALL BY NAME
    SELECT 'rating_history' AS table_name, count() AS rows_checked,
        count() FILTER (provider_id IS NULL OR created_date IS NULL) AS missing_key,
        count(provider_id) FILTER (provider_id NOT IN (FROM known_stores)) AS unknown_store,
        count(order_id) FILTER (order_id NOT IN (FROM known_orders)) AS unknown_order,
        count() FILTER (alike > 1) AS repeated_key,
        count() FILTER (rating_value NOT BETWEEN 1 AND 5) AS rating_out_of_range
    FROM (SELECT *, count(order_id) OVER (PARTITION BY order_id) AS alike FROM rating_history)
)
SELECT table_name, rule_name, rows_checked, rows_failed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, rows_checked)) INTO NAME rule_name VALUE rows_failed)
