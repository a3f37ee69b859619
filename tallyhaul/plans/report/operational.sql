SELECT grain, period,
    count() AS delivered_orders,
    count(DISTINCT provider_id) AS active_stores,
    avg(if(is_honey_order, 100, 0)) AS honey_order_rate,
    avg(if(is_bad_order, 100, 0)) AS bad_order_rate,
    avg(if(is_late_delivery, 100, 0)) AS late_delivery_rate,
    avg(if(is_late_pickup, 100, 0)) AS late_pickup_rate,
    avg(order_delivery_minutes) AS avg_delivery_minutes,
    avg(courier_delivery_time_min) AS avg_courier_delivery_min
FROM ($orders_by_period)
WHERE order_state = 'delivered'
GROUP BY grain, period
