SELECT *, strftime(order_created_date, '%Y-%m') AS period, date_trunc('month', order_created_date)::DATE AS month
FROM orders_fact JOIN ($partner_catalogue) USING (provider_id)
WHERE order_state = 'delivered' AND order_created_date IS NOT NULL
