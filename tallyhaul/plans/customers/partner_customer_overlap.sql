WITH customers AS (
    SELECT country_code, group_name, user_id, count() OVER (PARTITION BY country_code, group_name) AS users
    FROM orders_fact JOIN ($partner_catalogue) USING (provider_id)
    WHERE order_state = 'delivered' AND user_id IS NOT NULL
    GROUP BY country_code, group_name, user_id
)
SELECT country_code, a.group_name AS group_a, b.group_name AS group_b, a.users AS users_a, b.users AS users_b,
    count() AS shared_users, shared_users / (users_a + users_b - shared_users) AS jaccard
FROM customers a JOIN customers b USING (country_code, user_id)
WHERE a.group_name < b.group_name
GROUP BY country_code, group_a, group_b, users_a, users_b
