SELECT order_id, rating_history.provider_id, rating_value::DOUBLE AS rating_value, comment,
    replace(strftime(created, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS created,
    created_date::VARCHAR AS created_date,
    ignore_rating::DOUBLE AS ignore_rating,
    order_reference_id,
    order_gmv::DOUBLE AS order_gmv
FROM rating_history LEFT JOIN orders_fact USING (order_id)
