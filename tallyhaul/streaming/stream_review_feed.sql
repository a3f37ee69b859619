SELECT DISTINCT complaints.provider_id, order_id, created, rating_value, comment, order_reference_id
FROM ($complaints) complaints LEFT JOIN orders_fact USING (order_id)
WHERE regexp_matches(comment, '[^ ]')
