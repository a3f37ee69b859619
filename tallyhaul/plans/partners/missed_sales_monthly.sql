WITH metrics AS (SELECT *, date_trunc('week', metric_timestamp_local)::DATE AS week FROM store_weekly_metrics),
availability AS (
    SELECT provider_id, week, avg(active_weight) AS planned, weighted_avg(active_value, active_weight) AS online
    FROM metrics WHERE active_value BETWEEN 0 AND 1 AND active_weight > 0 GROUP BY ALL),
acceptance AS (
    SELECT provider_id, week, weighted_avg(acceptance_value, acceptance_weight) AS accepted
    FROM metrics WHERE acceptance_value BETWEEN 0 AND 1 AND acceptance_weight > 0 GROUP BY ALL),
sales AS (
    SELECT provider_id, date_trunc('week', order_created_date)::DATE AS week, count() AS orders, sum(order_gmv) AS gmv
    FROM orders_fact WHERE order_state = 'delivered' GROUP BY ALL),
weeks AS (
    SELECT provider_id, week, coalesce(orders, 0) AS orders, coalesce(gmv, 0)::DOUBLE AS gmv,
        planned * (1 - online) AS offline, planned * online * coalesce(accepted, 1) AS selling,
        planned * online * (1 - coalesce(accepted, 1)) AS declining
    FROM (SELECT provider_id, week FROM metrics UNION SELECT provider_id, week FROM sales)
    LEFT JOIN sales USING (provider_id, week)
    LEFT JOIN availability USING (provider_id, week)
    LEFT JOIN acceptance USING (provider_id, week)
    WHERE week IS NOT NULL),
rates AS (
    SELECT own.provider_id, own.week, sum(near.orders) / sum(near.selling) AS order_rate, sum(near.gmv) / sum(near.selling) AS gmv_rate
    FROM weeks own JOIN weeks near ON own.provider_id = near.provider_id AND abs(own.week - near.week) <= 28 AND near.selling > 0
    GROUP BY ALL)
SELECT country_code, group_name, strftime(week, '%Y-%m') AS period,
    count() AS store_weeks,
    count() FILTER (order_rate * offline IS NULL) AS unestimated_weeks,
    sum(orders)::BIGINT AS orders,
    sum(order_rate * offline) AS orders_missed_offline,
    sum(order_rate * declining) AS orders_missed_declined,
    sum(gmv) AS gmv_local,
    sum(gmv_rate * (offline + declining)) AS missed_gmv_local
FROM weeks LEFT JOIN rates USING (provider_id, week) JOIN stores_dim USING (provider_id)
WHERE country_code IS NOT NULL AND group_name IS NOT NULL
GROUP BY ALL
