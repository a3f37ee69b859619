WITH sales AS (
    SELECT provider_id, date_trunc('week', order_created_date)::DATE AS week_start,
        count() AS orders, sum(provider_price_before_discount) AS price
    FROM orders_fact WHERE order_state = 'delivered' GROUP BY ALL
),
quality AS (
    SELECT provider_id, date_trunc('week', metric_timestamp_local)::DATE AS week_start,
        100 * sum(acceptance_value * acceptance_weight) / nullif(sum(acceptance_weight), 0) AS acceptance_rate,
        100 * sum(active_value * active_weight) / nullif(sum(active_weight), 0) AS availability_rate
    FROM store_weekly_metrics GROUP BY ALL
),
ratings AS (
    SELECT provider_id, date_trunc('week', created_date)::DATE AS week_start,
        count() AS reviews, avg(rating_value) AS avg_review_rating
    FROM rating_history WHERE ignore_rating IS NOT TRUE GROUP BY ALL
)
SELECT provider_id, week_start, coalesce(orders, 0) AS orders, coalesce(price, 0)::DOUBLE AS merchant_price_local,
    acceptance_rate, availability_rate, coalesce(reviews, 0) AS reviews_count, avg_review_rating
FROM sales FULL JOIN quality USING (provider_id, week_start) LEFT JOIN ratings USING (provider_id, week_start)
WHERE provider_id IS NOT NULL AND week_start IS NOT NULL
