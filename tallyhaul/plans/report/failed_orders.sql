SELECT grain, period,
    count() AS total_placed,
    count() FILTER (order_state = 'delivered') AS delivered,
    count(order_state) - delivered AS failed_total,
    100 * failed_total / total_placed AS failed_rate_pct
FROM ($orders_by_period)
GROUP BY grain, period
