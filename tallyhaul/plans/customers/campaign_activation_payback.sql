WITH activations AS (
    SELECT DISTINCT ON (user_id) user_id, order_created_date AS day,
        (demand_incentives_local > 0) IS TRUE AS discounted,
        list_sum(list_value(*COLUMNS('_spend_'))) AS spend
    FROM ($customer_orders)
    WHERE is_first_delivery_order
    ORDER BY order_created_date, order_id
),
follow_ups AS (
    SELECT user_id, count() AS orders, sum(order_gmv_eur) AS gmv
    FROM activations JOIN ($customer_orders) USING (user_id)
    WHERE order_created_date BETWEEN day + 1 AND day + 28
    GROUP BY ALL
)
SELECT strftime(day, '%Y-%m') AS period, discounted, count() AS users_activated,
    coalesce(sum(spend), 0)::DOUBLE AS activation_spend_eur, count(orders) AS repeat_users,
    coalesce(sum(orders), 0)::BIGINT AS repeat_orders, coalesce(sum(gmv), 0) AS repeat_gmv_eur
FROM activations LEFT JOIN follow_ups USING (user_id)
GROUP BY ALL
