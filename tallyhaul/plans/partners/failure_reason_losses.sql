WITH reasons AS (
    SELECT *, 1 / count() OVER (PARTITION BY order_id) AS part
    FROM (SELECT DISTINCT order_id, reason FROM order_resolution WHERE reason IS NOT NULL)
),
failed AS (
    SELECT *, count() OVER (PARTITION BY country_code, group_name) AS failures
    FROM orders_fact JOIN ($partner_catalogue) USING (provider_id)
    WHERE order_state <> 'delivered'
)
SELECT country_code, group_name, reason, count() AS failed_orders,
    sum(coalesce(part, 1) * coalesce(order_gmv, 0)) AS lost_gmv_local,
    100 * sum(coalesce(part, 1)) / max(failures) AS failure_share_pct
FROM failed LEFT JOIN reasons USING (order_id)
GROUP BY ALL
