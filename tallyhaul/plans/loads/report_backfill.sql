WITH mondays AS (
    SELECT unnest(generate_series(DATE '2025-09-01', DATE '2026-09-07', INTERVAL 7 DAY))::DATE AS as_of
)
SELECT as_of, country_code, group_name, count() AS orders, sum(order_gmv)::DOUBLE AS gmv_local,
    count(DISTINCT user_id) AS active_users, count(DISTINCT provider_id) AS active_stores
FROM mondays JOIN ($partner_sales) ON order_created_date BETWEEN as_of - 28 AND as_of - 1
GROUP BY ALL
