WITH idle AS (
    SELECT provider_id, date_trunc('week', metric_timestamp_local)::DATE AS week
    FROM store_weekly_metrics
    WHERE active_value > 0 AND provider_id IS NOT NULL AND week IS NOT NULL
    EXCEPT
    SELECT provider_id, date_trunc('week', order_created_date)::DATE FROM orders_fact WHERE order_state = 'delivered'
),
openings AS (FROM idle EXCEPT SELECT provider_id, week + 7 FROM idle),
closings AS (FROM idle EXCEPT SELECT provider_id, week - 7 FROM idle)
SELECT provider_id, openings.week AS first_week, min(closings.week) AS last_week,
    (last_week - first_week) // 7 + 1 AS idle_weeks
FROM openings JOIN closings USING (provider_id)
WHERE closings.week >= openings.week
GROUP BY provider_id, first_week
