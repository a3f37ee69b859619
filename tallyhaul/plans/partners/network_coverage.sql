WITH listed AS (
    SELECT *,
        provider_status = 'active' AND lifecycle_status = 'ready_for_work' AS live,
        EXISTS (
            FROM orders_fact
            WHERE provider_id = stores_dim.provider_id AND order_state = 'delivered'
                AND order_created_date BETWEEN '2026-08-10' AND '2026-09-06'
        ) AS sold,
        EXISTS (
            FROM store_weekly_metrics
            WHERE provider_id = stores_dim.provider_id AND active_value > 0
                AND metric_timestamp_local::DATE BETWEEN '2026-08-10' AND '2026-09-06'
        ) AS online
    FROM stores_dim
    WHERE country_code IS NOT NULL AND group_name IS NOT NULL
)
SELECT country_code, group_name, city_name,
    count(DISTINCT provider_id) AS listed_stores,
    count(DISTINCT provider_id) FILTER (live) AS live_stores,
    count(DISTINCT provider_id) FILTER (live AND sold) AS selling_stores,
    count(DISTINCT provider_id) FILTER (live AND NOT sold AND online) AS idle_stores,
    live_stores - selling_stores - idle_stores AS offline_stores
FROM listed
GROUP BY country_code, group_name, city_name
