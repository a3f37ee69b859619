WITH later AS (
    SELECT country_code, group_name, provider_id, month, count() AS orders, coalesce(sum(order_gmv), 0) AS gmv
    FROM ($partner_sales)
    GROUP BY ALL
),
earlier AS (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM later)
SELECT country_code, group_name, strftime(month, '%Y-%m') AS period,
    coalesce(sum(earlier.gmv), 0)::DOUBLE AS gmv_before,
    coalesce(sum(later.gmv) FILTER (earlier.gmv IS NULL), 0)::DOUBLE AS from_gained_stores,
    coalesce(-sum(earlier.gmv) FILTER (later.gmv IS NULL), 0)::DOUBLE AS from_lost_stores,
    coalesce(sum(earlier.gmv * (later.orders - earlier.orders) / earlier.orders), 0) AS from_order_count,
    coalesce(sum(later.gmv - earlier.gmv * later.orders / earlier.orders), 0) AS from_order_value,
    coalesce(sum(later.gmv), 0)::DOUBLE AS gmv_after
FROM earlier FULL JOIN later USING (country_code, group_name, provider_id, month)
WHERE month BETWEEN '2025-10-01' AND '2026-08-01'
GROUP BY ALL
