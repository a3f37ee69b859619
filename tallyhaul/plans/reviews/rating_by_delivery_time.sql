WITH verdicts AS (
    SELECT DISTINCT ON (order_id) order_id, rating_value
    FROM rating_history
    WHERE rating_value BETWEEN 1 AND 5 AND ignore_rating IS NOT TRUE
    ORDER BY created DESC NULLS LAST, rating_value
)
SELECT
    if(order_delivery_minutes >= 0, least(10 * floor(order_delivery_minutes / 10), 90)::INT, NULL) AS band_start,
    (total_refunded_amount > 0) IS TRUE AS refunded,
    count() AS orders,
    count(rating_value) AS reviewed_orders,
    avg(rating_value) AS avg_review_rating,
    100 * avg((rating_value <= 2)::INT) AS low_rating_pct
FROM orders_fact LEFT JOIN verdicts USING (order_id)
WHERE order_state = 'delivered'
GROUP BY ALL
