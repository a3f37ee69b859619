WITH RECURSIVE customers AS (
    SELECT provider_id, user_id, count() OVER (PARTITION BY provider_id) AS size
    FROM orders_fact
    WHERE order_state = 'delivered' AND provider_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY provider_id, user_id
),
links AS (
    SELECT one.provider_id, other.provider_id AS neighbour
    FROM customers one JOIN customers other USING (user_id)
    WHERE one.provider_id <> other.provider_id
    GROUP BY ALL
    HAVING count() >= 3 AND 10 * count() >= max(one.size + other.size) - count()
),
reached (provider_id, member) AS (
    SELECT provider_id, provider_id FROM customers
    UNION
    SELECT reached.provider_id, neighbour FROM reached JOIN links ON member = links.provider_id
)
SELECT provider_id, min(member) AS area_id, count(DISTINCT member) AS area_stores,
    (SELECT count() FROM links WHERE links.provider_id = reached.provider_id) AS linked_stores
FROM reached
GROUP BY provider_id
