SELECT provider_id, metric_timestamp_local AS latest_at,
    100 * sum(acceptance_value * acceptance_weight) / nullif(sum(acceptance_weight), 0) AS acceptance_rate,
    100 * sum(active_value * active_weight) / nullif(sum(active_weight), 0) AS availability_rate,
    sum(rating_value * rating_weight) / nullif(sum(rating_weight), 0) AS avg_rating
FROM store_weekly_metrics
WHERE provider_id IS NOT NULL
GROUP BY provider_id, latest_at
QUALIFY latest_at = max(latest_at) OVER (PARTITION BY provider_id)
