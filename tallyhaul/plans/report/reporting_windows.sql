WITH days AS (
    SELECT order_created_date AS day, count() AS orders FROM orders_fact WHERE day IS NOT NULL GROUP BY ALL
),
bounds AS (
    SELECT day AS as_of,
        date_trunc('month', day - INTERVAL 1 MONTH)::DATE AS previous_month_start,
        last_day(previous_month_start) AS data_end,
        date_trunc('week', day)::DATE - 28 AS weekly_start,
        weekly_start + 27 AS weekly_end,
        day - 7 AS current_start
    FROM days
)
SELECT *,
    (SELECT coalesce(sum(orders), 0) FROM days WHERE day BETWEEN '2025-09-01' AND data_end)::BIGINT AS monthly_orders,
    (SELECT coalesce(sum(orders), 0) FROM days WHERE day BETWEEN weekly_start AND weekly_end)::BIGINT AS weekly_orders
FROM bounds
