WITH visits AS (
    SELECT DISTINCT country_code, user_id, order_created_date AS day FROM ($country_sales) WHERE user_id IS NOT NULL
),
calendar AS (
    SELECT country_code, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS as_of
    FROM visits
    GROUP BY country_code
)
SELECT calendar.country_code, as_of,
    count(DISTINCT user_id) FILTER (day = as_of) AS users_1d,
    count(DISTINCT user_id) FILTER (day > as_of - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d
FROM calendar LEFT JOIN visits ON visits.country_code = calendar.country_code AND day BETWEEN as_of - 27 AND as_of
GROUP BY ALL
