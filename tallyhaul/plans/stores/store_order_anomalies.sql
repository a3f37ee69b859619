WITH counts AS (
    SELECT provider_id, date_trunc('week', order_created_date)::DATE AS week_start, count() AS sold
    FROM orders_fact
    WHERE order_state = 'delivered' AND provider_id IS NOT NULL AND order_created_date <= '2026-09-06'
    GROUP BY ALL
),
calendar AS (
    SELECT provider_id, unnest(generate_series(min(week_start), DATE '2026-08-31', INTERVAL 7 DAY))::DATE AS week_start
    FROM counts
    GROUP BY provider_id
),
series AS (
    SELECT provider_id, week_start, coalesce(sold, 0) AS orders,
        list(orders) OVER (
            PARTITION BY provider_id ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
        ) AS earlier
    FROM calendar LEFT JOIN counts USING (provider_id, week_start)
),
means AS (SELECT *, list_avg(earlier) AS baseline_mean FROM series WHERE len(earlier) = 8),
spreads AS (SELECT *, list_avg([(n - baseline_mean) ** 2 FOR n IN earlier]) AS spread FROM means)
SELECT provider_id, week_start, orders, baseline_mean, sqrt(spread) AS baseline_stddev,
    if(orders > baseline_mean, 'spike', 'drop') AS direction
FROM spreads
WHERE (orders - baseline_mean) ** 2 > 9 * greatest(spread, 1)
