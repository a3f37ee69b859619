SELECT date_trunc('week', order_created_date)::DATE::VARCHAR AS period, provider_id, provider_name, city_name,
    count() AS orders,
    sum(provider_price_before_discount)::DOUBLE AS merchant_price_local,
    merchant_price_local / orders AS aov_local
FROM orders_fact JOIN (SELECT provider_id FROM ($network_stores)) USING (provider_id)
WHERE order_state = 'delivered' AND order_created_date BETWEEN '2026-08-10' AND '2026-09-06'
GROUP BY period, provider_id, provider_name, city_name
