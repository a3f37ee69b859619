SELECT country_code, group_name, period, count() AS timed_orders,
    quantile_cont(order_delivery_minutes, 0.5) AS p50_minutes,
    quantile_cont(order_delivery_minutes, 0.9) AS p90_minutes,
    quantile_cont(order_delivery_minutes, 0.99) AS p99_minutes
FROM ($partner_sales)
WHERE order_delivery_minutes IS NOT NULL
GROUP BY ALL
