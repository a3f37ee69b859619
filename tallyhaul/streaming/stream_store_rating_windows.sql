SELECT provider_id, window_start, count() AS reviews_count, avg(rating_value) AS avg_review_rating,
    count() FILTER (regexp_matches(comment, '[^ ]')) AS comments_count
FROM (SELECT *, date_trunc('week', created_date)::DATE - unnest([0, 7, 14, 21]) AS window_start FROM rating_history)
WHERE provider_id IS NOT NULL AND created_date IS NOT NULL AND ignore_rating IS NOT TRUE
GROUP BY ALL
