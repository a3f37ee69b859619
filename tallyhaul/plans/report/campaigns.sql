SELECT grain, period,
    sum(demand_incentives_local)::DOUBLE AS campaigns_discount_local,
    coalesce(sum(list_sum(list_value(*COLUMNS('^platform_spend_')))), 0)::DOUBLE AS platform_spend_eur,
    coalesce(sum(list_sum(list_value(*COLUMNS('^provider_spend_')))), 0)::DOUBLE AS merchant_spend_eur,
    count() FILTER (demand_incentives_local > 0) AS campaign_orders
FROM ($orders_by_period)
WHERE order_state = 'delivered'
GROUP BY grain, period
