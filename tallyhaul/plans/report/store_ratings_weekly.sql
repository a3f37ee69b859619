SELECT period, provider_id,
    avg(rating_value) AS avg_review_rating,
    count() AS reviews_count,
    count() FILTER (regexp_matches(comment, '[^ ]')) AS comments_count
FROM ($recent_reviews)
GROUP BY ALL
