WITH sales AS (
    SELECT * EXCLUDE (period, city_name), year(month) || '-Q' || quarter(month) AS period, listed_city AS city_name
    FROM ($partner_sales)
)
SELECT period,
    CASE grouping(country_code, group_name, city_name)
        WHEN 0 THEN 'city' WHEN 1 THEN 'partner' WHEN 3 THEN 'country' ELSE 'all'
    END AS rollup_level,
    country_code, group_name, city_name,
    count() AS orders, sum(order_gmv_eur) AS gmv_eur, gmv_eur / orders AS aov_eur,
    count(DISTINCT user_id) AS active_users, count(DISTINCT provider_id) AS active_stores
FROM sales
GROUP BY period, ROLLUP (country_code, group_name, city_name)
