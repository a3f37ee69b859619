WITH owners AS (
    SELECT provider_id, count() AS pairs, any_value(country_code) AS country, any_value(group_name) AS owner
    FROM (SELECT DISTINCT provider_id, country_code, group_name FROM stores_dim)
    GROUP BY provider_id
),
judged AS (
    SELECT *,
        CASE
            WHEN order_created_date IS NULL THEN 'no_date'
            WHEN pairs IS NULL THEN 'unknown_store'
            WHEN pairs > 1 THEN 'ambiguous_store'
            ELSE 'loaded'
        END AS outcome
    FROM orders_fact LEFT JOIN owners USING (provider_id)
)
SELECT order_id, outcome, country AS country_code, owner AS group_name,
    strftime(order_created_date, '%Y-%m') AS order_month,
    date_trunc('week', order_created_date)::DATE::VARCHAR AS order_week,
    coalesce(list_sum(list_value(*COLUMNS('^platform_spend_'))), 0)::DOUBLE AS platform_spend_eur,
    coalesce(list_sum(list_value(*COLUMNS('^provider_spend_'))), 0)::DOUBLE AS merchant_spend_eur
FROM judged WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT order_id, outcome FROM judged WHERE outcome <> 'loaded'
