WITH metrics AS (
    SELECT provider_id, strftime(metric_timestamp_local, '%Y-%m') AS period,
        sum(rating_value * rating_weight) / nullif(sum(rating_weight), 0) AS metric_rating
    FROM store_weekly_metrics GROUP BY ALL
),
reviews AS (
    SELECT provider_id, strftime(created_date, '%Y-%m') AS period, avg(rating_value) AS review_rating
    FROM rating_history WHERE ignore_rating IS NOT TRUE GROUP BY ALL
)
SELECT *,
    CASE
        WHEN review_rating IS NULL THEN 'metric_only'
        WHEN metric_rating IS NULL THEN 'reviews_only'
        WHEN abs(metric_rating - review_rating) > 0.500001 THEN 'differs'
        ELSE 'agrees'
    END AS status
FROM metrics FULL JOIN reviews USING (provider_id, period)
WHERE provider_id IS NOT NULL AND period IS NOT NULL AND coalesce(metric_rating, review_rating) IS NOT NULL
