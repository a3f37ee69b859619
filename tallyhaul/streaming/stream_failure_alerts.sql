SELECT provider_id, date_trunc('week', order_created_date)::DATE AS week_start, count() AS total_placed,
    count() FILTER (order_state <> 'delivered') AS failed_total, 100 * failed_total / total_placed AS failed_rate_pct
FROM orders_fact
WHERE provider_id IS NOT NULL AND week_start IS NOT NULL
GROUP BY provider_id, week_start
HAVING total_placed >= 5 AND 4 * failed_total >= total_placed
