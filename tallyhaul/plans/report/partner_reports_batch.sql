WITH accepted AS (
    SELECT *, date_trunc('week', as_of)::DATE AS monday, date_trunc('month', as_of)::DATE AS first_of_month
    FROM report_requests
    WHERE country_code IS NOT NULL AND group_name IS NOT NULL AND data_start IS NOT NULL AND as_of IS NOT NULL
),
listed AS (SELECT * FROM accepted JOIN stores_dim USING (country_code, group_name)),
sold AS (
    SELECT request_id, order_gmv, strftime(order_created_date, '%Y-%m') AS month,
        order_created_date >= data_start AND order_created_date < first_of_month AS in_months,
        order_created_date BETWEEN monday - 28 AND monday - 1 AS in_weeks
    FROM listed JOIN orders_fact USING (provider_id)
    WHERE order_state = 'delivered'
)
SELECT accepted.request_id, 'written' AS status,
    count(DISTINCT month) FILTER (in_months) AS month_count,
    count() FILTER (in_months) AS monthly_orders,
    coalesce(sum(order_gmv) FILTER (in_months), 0)::DOUBLE AS gmv_local,
    count() FILTER (in_weeks) AS weekly_orders,
    (
        SELECT count() FROM listed
        WHERE listed.request_id = accepted.request_id
            AND provider_status = 'active' AND lifecycle_status = 'ready_for_work'
    ) AS network_store_count
FROM accepted LEFT JOIN sold USING (request_id)
GROUP BY accepted.request_id
UNION ALL BY NAME
SELECT request_id, 'rejected' AS status FROM report_requests ANTI JOIN accepted USING (request_id)
