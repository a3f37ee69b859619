SELECT *
FROM orders_fact JOIN (SELECT DISTINCT provider_id, country_code FROM stores_dim) USING (provider_id)
WHERE order_state = 'delivered' AND order_created_date IS NOT NULL AND country_code IS NOT NULL
