WITH matched AS (SELECT * FROM store_weekly_metrics JOIN ($matched_catalogue) USING (provider_id)),
periods AS (
    SELECT 'monthly' AS grain, strftime(metric_timestamp_local, '%Y-%m') AS period, *
    FROM matched WHERE metric_timestamp_local BETWEEN '2025-09-01 00:00' AND '2026-08-31 00:00'
    UNION ALL
    SELECT 'weekly', metric_timestamp_local::DATE::VARCHAR, *
    FROM matched WHERE metric_timestamp_local BETWEEN '2026-08-10 00:00' AND '2026-09-06 00:00'
)
SELECT grain, period,
    $acceptance_rate AS acceptance_rate, $availability_rate AS availability_rate, $weighted_rating AS avg_rating
FROM periods
GROUP BY grain, period
