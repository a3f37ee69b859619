WITH sales AS ($store_weekly),
quality AS ($store_quality_weekly),
fallback AS (
    SELECT DISTINCT ON (provider_id) provider_id, provider_name AS fallback_name, city_name
    FROM ($network_stores)
    ORDER BY provider_name DESC NULLS LAST, city_name DESC NULLS LAST
),
weeks AS (
    SELECT *, NULL::VARCHAR AS listed_name
    FROM sales LEFT JOIN (SELECT DISTINCT * EXCLUDE (provider_name) FROM quality) USING (period, provider_id)
    UNION ALL BY NAME
    SELECT quality.* EXCLUDE (provider_name), city_name, 0 AS orders, 0 AS merchant_price_local,
        quality.provider_name AS listed_name,
        if(listed_name <> '', listed_name, fallback_name) AS provider_name
    FROM quality ANTI JOIN sales USING (period, provider_id) JOIN fallback USING (provider_id)
)
SELECT weeks.* EXCLUDE (listed_name), avg_review_rating,
    coalesce(reviews_count, 0) AS reviews_count,
    coalesce(comments_count, 0) AS comments_count,
    row_number() OVER (
        ORDER BY orders = 0, period, orders DESC, listed_name NULLS FIRST, provider_id,
            provider_name NULLS FIRST, city_name NULLS FIRST
    ) AS record_no
FROM weeks LEFT JOIN ($store_ratings_weekly) USING (period, provider_id)
