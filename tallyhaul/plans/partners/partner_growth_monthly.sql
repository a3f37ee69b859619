WITH totals AS (
    SELECT country_code, group_name, month, count() AS orders, sum(order_gmv) AS gmv FROM ($partner_sales) GROUP BY ALL
),
calendar AS (
    SELECT country_code, group_name, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM totals
    GROUP BY country_code, group_name
),
filled AS (
    SELECT country_code, group_name, month, coalesce(orders, 0) AS orders, coalesce(gmv, 0) AS gmv
    FROM calendar LEFT JOIN totals USING (country_code, group_name, month)
)
SELECT country_code, group_name, strftime(month, '%Y-%m') AS period, orders, gmv::DOUBLE AS gmv_local,
    (sum(gmv) OVER timeline)::DOUBLE AS gmv_to_date,
    100 * (gmv - lag(gmv, 1) OVER timeline) / nullif(lag(gmv, 1) OVER timeline, 0) AS gmv_mom_pct,
    100 * (gmv - lag(gmv, 12) OVER timeline) / nullif(lag(gmv, 12) OVER timeline, 0) AS gmv_yoy_pct
FROM filled
WINDOW timeline AS (PARTITION BY country_code, group_name ORDER BY month)
