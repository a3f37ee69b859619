WITH written AS (
    SELECT DISTINCT provider_id, created, order_id, rating_value, comment
    FROM rating_history
    WHERE provider_id IS NOT NULL AND created IS NOT NULL AND ignore_rating IS NOT TRUE
        AND regexp_matches(comment, '[^ ]')
)
SELECT written.provider_id,
    row_number() OVER (
        PARTITION BY written.provider_id ORDER BY created DESC, order_id NULLS FIRST, rating_value NULLS FIRST, comment
    ) AS review_no,
    created, rating_value, comment, order_reference_id
FROM written LEFT JOIN orders_fact USING (order_id)
QUALIFY review_no <= 5
