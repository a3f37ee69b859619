WITH matched AS (SELECT orders_fact.* FROM orders_fact JOIN ($matched_catalogue) USING (provider_id))
SELECT 'monthly' AS grain, strftime(order_created_date, '%Y-%m') AS period, *
FROM matched WHERE order_created_date BETWEEN '2025-09-01' AND '2026-08-31'
UNION ALL
SELECT 'weekly', date_trunc('week', order_created_date)::DATE::VARCHAR, *
FROM matched WHERE order_created_date BETWEEN '2026-08-10' AND '2026-09-06'
