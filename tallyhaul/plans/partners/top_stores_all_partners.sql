WITH ranked AS (
    SELECT country_code, group_name, period, month, provider_id,
        row_number() OVER (
            PARTITION BY country_code, group_name, period
            ORDER BY sum(provider_price_before_discount) DESC NULLS LAST, provider_id
        ) AS store_rank,
        count() AS orders,
        sum(provider_price_before_discount)::DOUBLE AS merchant_price_local
    FROM ($partner_sales)
    GROUP BY country_code, group_name, period, month, provider_id
),
earlier AS (
    SELECT country_code, group_name, provider_id, (month + INTERVAL 1 MONTH)::DATE AS month, store_rank AS previous_rank
    FROM ranked
)
SELECT * EXCLUDE (month)
FROM ranked LEFT JOIN earlier USING (country_code, group_name, provider_id, month)
WHERE store_rank <= 15
