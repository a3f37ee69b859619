WITH counted AS (
    SELECT *,
        row_number() OVER (PARTITION BY order_id, country_code, group_name) > 1 AS repeated,
        count(DISTINCT (country_code, group_name)) OVER (PARTITION BY order_id) > 1 AS shared
    FROM ($partner_sales)
)
SELECT country_code, group_name, period,
    count(DISTINCT provider_id) FILTER (repeated OR shared) AS affected_stores,
    count() AS reported_orders,
    count() FILTER (repeated) AS repeated_orders,
    count(DISTINCT order_id) FILTER (shared) AS shared_orders,
    coalesce(sum(order_gmv), 0)::DOUBLE AS reported_gmv_local,
    coalesce(sum(order_gmv) FILTER (repeated), 0)::DOUBLE AS repeated_gmv_local
FROM counted
GROUP BY ALL
HAVING affected_stores > 0
