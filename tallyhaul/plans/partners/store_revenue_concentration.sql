WITH sales AS (
    SELECT country_code, group_name, provider_id, sum(provider_price_before_discount) AS price
    FROM orders_fact JOIN ($partner_catalogue) USING (provider_id)
    WHERE order_state = 'delivered'
    GROUP BY ALL
    HAVING price > 0
)
SELECT country_code, group_name, provider_id, price::DOUBLE AS merchant_price_local,
    row_number() OVER best_first AS store_rank,
    100 * price / sum(price) OVER partner AS share_pct,
    100 * sum(price) OVER best_first / sum(price) OVER partner AS cumulative_share_pct
FROM sales
WINDOW partner AS (PARTITION BY country_code, group_name),
    best_first AS (PARTITION BY country_code, group_name ORDER BY price DESC, provider_id)
