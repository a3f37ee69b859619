SELECT $acceptance_rate AS acceptance_rate, $availability_rate AS availability_rate, $weighted_rating AS avg_rating
FROM store_weekly_metrics JOIN ($matched_catalogue) USING (provider_id)
WHERE metric_timestamp_local >= '2026-09-06 00:00'
