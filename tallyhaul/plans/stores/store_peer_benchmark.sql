WITH months AS (
    SELECT country_code, listed.city_name, strftime(order_created_date, '%Y-%m') AS period, provider_id,
        count() AS orders, coalesce(sum(order_gmv), 0) AS gmv, count() FILTER (is_late_delivery) AS late
    FROM orders_fact
    JOIN (SELECT DISTINCT provider_id, country_code, city_name FROM stores_dim) listed USING (provider_id)
    WHERE order_state = 'delivered' AND period IS NOT NULL AND country_code IS NOT NULL AND listed.city_name IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (gmv, late), gmv / orders AS aov_local, 100 * late / orders AS late_delivery_rate,
    count() OVER peers AS peer_stores,
    sum(gmv) OVER peers / sum(orders) OVER peers AS peer_aov_local,
    100 * sum(late) OVER peers / sum(orders) OVER peers AS peer_late_delivery_rate
FROM months
WINDOW peers AS (
    PARTITION BY country_code, city_name, period
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
