SELECT date_trunc('week', created_date)::DATE::VARCHAR AS period, *
FROM rating_history JOIN ($network_stores) USING (provider_id)
WHERE ignore_rating IS NOT TRUE AND created_date BETWEEN '2026-08-10' AND '2026-09-06'
