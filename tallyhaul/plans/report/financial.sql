SELECT grain, period,
    count() AS orders,
    sum(provider_price_before_discount)::DOUBLE AS merchant_price_local,
    merchant_price_local / orders AS merchant_price_per_order,
    sum(order_gmv)::DOUBLE AS gmv_local,
    gmv_local / orders AS aov_local,
    count(DISTINCT user_id) FILTER (is_first_delivery_order) AS users_activated,
    count(DISTINCT user_id) AS active_users,
    100 * sum(total_refunded_amount) / nullif(gmv_local, 0) AS refund_rate_pct,
    gmv_local / nullif(sum(order_gmv_eur), 0) AS local_per_eur
FROM ($orders_by_period)
WHERE order_state = 'delivered'
GROUP BY grain, period
