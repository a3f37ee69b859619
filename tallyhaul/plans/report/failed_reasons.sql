SELECT grain, period, reason, actor_type, count() AS cnt
FROM ($orders_by_period) JOIN order_resolution USING (order_id)
WHERE order_state <> 'delivered'
GROUP BY ALL
