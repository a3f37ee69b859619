WITH sales AS (
    SELECT country_code, group_name, strftime(order_created_date, '%Y-%m') AS period,
        count() AS total_placed,
        avg(if(order_state <> 'delivered', 100, 0)) AS failed_rate_pct,
        (sum(order_gmv) FILTER (order_state = 'delivered'))::DOUBLE AS gmv_local,
        count(DISTINCT user_id) FILTER (order_state = 'delivered') AS active_users,
        100 * sum(total_refunded_amount) FILTER (order_state = 'delivered') / nullif(gmv_local, 0) AS refund_rate_pct,
        avg(if(is_late_delivery, 100, 0)) FILTER (order_state = 'delivered') AS late_delivery_rate
    FROM orders_fact JOIN ($partner_catalogue) USING (provider_id)
    WHERE order_created_date IS NOT NULL
    GROUP BY country_code, group_name, period
),
availability AS (
    SELECT country_code, group_name, strftime(metric_timestamp_local, '%Y-%m') AS period,
        100 * sum(active_value * active_weight) / nullif(sum(active_weight), 0) AS availability_rate
    FROM store_weekly_metrics JOIN ($partner_catalogue) USING (provider_id)
    GROUP BY ALL
),
ratings AS (
    SELECT country_code, group_name, strftime(created_date, '%Y-%m') AS period, avg(rating_value) AS avg_review_rating
    FROM rating_history JOIN ($partner_catalogue) USING (provider_id)
    WHERE ignore_rating IS NOT TRUE
    GROUP BY ALL
)
FROM sales
LEFT JOIN availability USING (country_code, group_name, period)
LEFT JOIN ratings USING (country_code, group_name, period)
