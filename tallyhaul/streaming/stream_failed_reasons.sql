SELECT date_trunc('week', order_created_date)::DATE::VARCHAR AS period, reason, actor_type, count() AS cnt
FROM orders_fact JOIN order_resolution USING (order_id)
WHERE order_state <> 'delivered' AND period IS NOT NULL
GROUP BY ALL
