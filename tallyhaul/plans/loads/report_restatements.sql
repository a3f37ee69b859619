WITH versions AS (
    SELECT *, true AS old FROM orders_fact UNION ALL BY NAME SELECT *, false AS old FROM ($corrected_orders)
)
SELECT country_code, group_name, strftime(order_created_date, '%Y-%m') AS period,
    count() FILTER (old) AS orders_before,
    count() FILTER (NOT old) AS orders_after,
    coalesce(sum(order_gmv) FILTER (old), 0)::DOUBLE AS gmv_before,
    coalesce(sum(order_gmv) FILTER (NOT old), 0)::DOUBLE AS gmv_after,
    coalesce(sum(total_refunded_amount) FILTER (old), 0)::DOUBLE AS refunded_before,
    coalesce(sum(total_refunded_amount) FILTER (NOT old), 0)::DOUBLE AS refunded_after
FROM versions JOIN ($partner_catalogue) USING (provider_id)
WHERE order_state = 'delivered' AND order_created_date BETWEEN '2025-09-01' AND '2026-08-31'
GROUP BY country_code, group_name, period
HAVING (orders_before, gmv_before, refunded_before) <> (orders_after, gmv_after, refunded_after)
