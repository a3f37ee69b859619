WITH RECURSIVE signed AS (
    SELECT rating_history.provider_id, user_id, rating_value, avg(rating_value) OVER () AS overall
    FROM rating_history JOIN orders_fact USING (order_id)
    WHERE rating_history.provider_id IS NOT NULL AND user_id IS NOT NULL
        AND rating_value BETWEEN 1 AND 5 AND ignore_rating IS NOT TRUE
),
effects (iteration, provider_id, effect) AS (
    SELECT DISTINCT 0, provider_id, 0::DOUBLE FROM signed
    UNION ALL
    SELECT iteration + 1, provider_id, sum(rating_value - overall - user_effect) / (count() + 5)
    FROM (
        SELECT *, sum(rating_value - overall - effect) OVER by_user / (count() OVER by_user + 5) AS user_effect
        FROM signed JOIN effects USING (provider_id)
        WHERE iteration < 10
        WINDOW by_user AS (PARTITION BY user_id)
    )
    GROUP BY iteration, provider_id
)
SELECT provider_id, count() AS reviews_count, avg(rating_value) AS avg_review_rating,
    max(overall + effect) AS adjusted_rating
FROM signed JOIN effects USING (provider_id)
WHERE iteration = 10
GROUP BY provider_id
