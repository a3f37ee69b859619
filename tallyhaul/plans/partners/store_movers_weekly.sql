WITH changes AS (
    SELECT country_code, group_name, provider_id,
        coalesce(sum(order_gmv) FILTER (order_created_date BETWEEN '2026-08-24' AND '2026-08-30'), 0) AS earlier,
        coalesce(sum(order_gmv) FILTER (order_created_date BETWEEN '2026-08-31' AND '2026-09-06'), 0) AS later
    FROM ($partner_sales)
    GROUP BY ALL
)
SELECT country_code, group_name, if(later > earlier, 'up', 'down') AS direction,
    row_number() OVER (
        PARTITION BY country_code, group_name, direction ORDER BY abs(later - earlier) DESC, provider_id
    ) AS mover_rank,
    provider_id, earlier::DOUBLE AS gmv_before, later::DOUBLE AS gmv_after, (later - earlier)::DOUBLE AS gmv_change
FROM changes
WHERE later <> earlier
QUALIFY mover_rank <= 5
