WITH sequenced AS (
    SELECT provider_id, provider_name, order_created_date,
        row_number() OVER in_sequence AS place,
        count() OVER (PARTITION BY provider_id) AS total,
        lag(provider_name) OVER in_sequence AS name_before
    FROM orders_fact
    WHERE provider_id IS NOT NULL AND order_created_date IS NOT NULL AND provider_name IS NOT NULL
    WINDOW in_sequence AS (PARTITION BY provider_id ORDER BY order_created_date, order_id)
)
SELECT provider_id, row_number() OVER versions AS version_no, provider_name,
    order_created_date AS valid_from,
    lead(order_created_date) OVER versions AS valid_to,
    coalesce(lead(place) OVER versions, total + 1) - place AS orders
FROM sequenced
WHERE provider_name IS DISTINCT FROM name_before
WINDOW versions AS (PARTITION BY provider_id ORDER BY place)
