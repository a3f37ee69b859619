WITH reasons AS (
    SELECT *, count() OVER (PARTITION BY order_id) AS reasons
    FROM (SELECT DISTINCT order_id, reason FROM order_resolution WHERE reason IS NOT NULL)
)
SELECT country_code, group_name, period, reason, count() AS refunded_orders,
    sum(total_refunded_amount / coalesce(reasons.reasons, 1)) AS refunded_local
FROM ($partner_sales) LEFT JOIN reasons USING (order_id)
WHERE total_refunded_amount <> 0
GROUP BY ALL
