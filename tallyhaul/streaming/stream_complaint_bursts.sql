WITH spaced AS (
    SELECT provider_id, created,
        created > lag(created) OVER (PARTITION BY provider_id ORDER BY created) + INTERVAL 72 HOUR AS after_gap
    FROM (SELECT DISTINCT provider_id, order_id, created FROM ($complaints) WHERE created IS NOT NULL)
),
grouped AS (SELECT *, count() FILTER (after_gap) OVER (PARTITION BY provider_id ORDER BY created) AS burst FROM spaced)
SELECT provider_id, min(created) AS first_at, max(created) AS last_at, count() AS complaints
FROM grouped
GROUP BY provider_id, burst
HAVING complaints >= 2
