WITH customers AS (
    SELECT country_code, user_id, list(DISTINCT date_trunc('month', order_created_date)::DATE) AS months
    FROM ($country_sales)
    WHERE user_id IS NOT NULL AND order_created_date <= '2026-08-31'
    GROUP BY ALL
),
calendar AS (
    SELECT country_code,
        unnest(generate_series(min(list_min(months)), DATE '2026-08-01', INTERVAL 1 MONTH))::DATE AS month
    FROM customers
    GROUP BY country_code
),
states AS (
    SELECT country_code, month, month = list_min(months) AS is_new, list_contains(months, month) AS active,
        list_contains(months, (month - INTERVAL 1 MONTH)::DATE) AS was_active
    FROM calendar JOIN customers USING (country_code)
)
SELECT country_code, strftime(month, '%Y-%m') AS period,
    count() FILTER (active) AS active_users,
    count() FILTER (is_new) AS new_users,
    count() FILTER (active AND was_active) AS retained_users,
    count() FILTER (active AND NOT was_active AND NOT is_new) AS returned_users,
    count() FILTER (was_active AND NOT active) AS lapsed_users
FROM states
GROUP BY ALL
