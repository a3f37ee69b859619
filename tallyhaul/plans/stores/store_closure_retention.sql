WITH sold AS (
    SELECT provider_id, user_id, order_created_date AS day FROM orders_fact
    WHERE order_state = 'delivered' AND provider_id IS NOT NULL AND order_created_date IS NOT NULL),
listed AS (
    SELECT DISTINCT country_code, group_name, provider_id FROM stores_dim
    WHERE country_code IS NOT NULL AND group_name IS NOT NULL),
closed AS (
    SELECT provider_id, max(day) AS last_order_date
    FROM sold ANTI JOIN (FROM stores_dim WHERE provider_status = 'active' AND lifecycle_status = 'ready_for_work') USING (provider_id)
    GROUP BY provider_id HAVING max(day) <= DATE '2026-08-16'),
fates AS (
    SELECT listed.*, last_order_date, earlier.user_id, count(later.day) > 0 AS returned, count(sibling.provider_id) > 0 AS kept
    FROM listed JOIN closed USING (provider_id)
    LEFT JOIN sold earlier ON earlier.provider_id = listed.provider_id AND earlier.day > last_order_date - 28
    LEFT JOIN sold later ON later.user_id = earlier.user_id AND later.day > last_order_date AND later.day <= last_order_date + 28
    LEFT JOIN listed sibling ON sibling.provider_id = later.provider_id
        AND sibling.country_code = listed.country_code AND sibling.group_name = listed.group_name
    GROUP BY ALL)
SELECT country_code, group_name, provider_id, last_order_date, count(user_id) AS customers,
    count(user_id) FILTER (kept) AS kept_users, count(user_id) FILTER (returned AND NOT kept) AS moved_users,
    count(user_id) FILTER (NOT returned) AS lost_users, 100 * kept_users / nullif(customers, 0) AS kept_pct
FROM fates
GROUP BY country_code, group_name, provider_id, last_order_date
