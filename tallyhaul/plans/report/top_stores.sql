SELECT provider_name, city_name, count() AS orders, sum(provider_price_before_discount)::DOUBLE AS merchant_price_local
FROM ($orders_by_period)
WHERE period = '2026-08' AND order_state = 'delivered'
GROUP BY ALL
ORDER BY merchant_price_local DESC NULLS LAST, provider_name NULLS FIRST, city_name NULLS FIRST
LIMIT 15
