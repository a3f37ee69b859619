SELECT metric_timestamp_local::DATE::VARCHAR AS period, provider_id, provider_name,
    $availability_rate AS availability_rate, $acceptance_rate AS acceptance_rate, $weighted_rating AS avg_rating
FROM store_weekly_metrics JOIN ($network_stores) USING (provider_id)
WHERE metric_timestamp_local BETWEEN '2026-08-10 00:00' AND '2026-09-06 00:00'
GROUP BY period, provider_id, provider_name
