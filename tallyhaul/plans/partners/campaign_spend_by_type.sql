WITH uses AS (
    SELECT country_code, group_name, period,
        unnest(['am', 'liquidity', 'marketing', 'user_lifecycle', 'merchant_lifecycle', 'other']) AS campaign_type,
        unnest(list_value(*COLUMNS('^platform_spend_'))) AS platform,
        unnest(list_value(*COLUMNS('^provider_spend_'))) AS merchant
    FROM ($partner_sales)
)
SELECT country_code, group_name, period, campaign_type, count() AS orders,
    coalesce(sum(platform), 0)::DOUBLE AS platform_spend_eur,
    coalesce(sum(merchant), 0)::DOUBLE AS merchant_spend_eur,
    100 * merchant_spend_eur / nullif(platform_spend_eur + merchant_spend_eur, 0) AS merchant_share_pct
FROM uses
WHERE platform <> 0 OR merchant <> 0
GROUP BY country_code, group_name, period, campaign_type
