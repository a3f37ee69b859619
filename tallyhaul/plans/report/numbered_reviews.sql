SELECT period, provider_id, provider_name, city_name, rating_value, comment,
    created::VARCHAR AS created_at,
    order_reference_id,
    row_number() OVER (
        ORDER BY created DESC NULLS LAST, order_id NULLS FIRST, provider_id, comment, period,
            provider_name NULLS FIRST, city_name NULLS FIRST, rating_value NULLS FIRST
    ) AS record_no
FROM ($recent_reviews) LEFT JOIN (SELECT order_id, order_reference_id FROM orders_fact) USING (order_id)
WHERE regexp_matches(comment, '[^ ]')
QUALIFY record_no <= 2000
