SELECT country_code, group_name, date_trunc('week', order_created_date)::DATE::VARCHAR AS period,
    count() AS orders, sum(order_gmv)::DOUBLE AS gmv_local, gmv_local / orders AS aov_local,
    count(DISTINCT user_id) AS active_users
FROM orders_fact JOIN stores_dim USING (provider_id)
WHERE order_state = 'delivered' AND period IS NOT NULL AND country_code IS NOT NULL AND group_name IS NOT NULL
GROUP BY country_code, group_name, period
