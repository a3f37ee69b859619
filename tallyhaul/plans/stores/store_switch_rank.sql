WITH RECURSIVE steps AS (
    SELECT provider_id, lag(provider_id) OVER (PARTITION BY user_id ORDER BY order_created_date, order_id) AS source
    FROM orders_fact
    WHERE order_state = 'delivered'
        AND user_id IS NOT NULL AND provider_id IS NOT NULL AND order_created_date IS NOT NULL
),
switches AS (SELECT source, provider_id AS target FROM steps WHERE source <> provider_id),
stores AS (
    SELECT provider_id,
        count() FILTER (source <> provider_id) AS switches_in,
        (SELECT count() FROM switches WHERE switches.source = steps.provider_id) AS switches_out,
        count() OVER () AS n
    FROM steps
    GROUP BY provider_id
),
scores AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM stores
    UNION ALL
    SELECT iteration + 1, provider_id, switches_in, switches_out, n,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(switches_out = 0, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT target, sum(score / switches_out) AS received
        FROM scores JOIN switches ON source = provider_id
        GROUP BY target
    ) ON target = provider_id
    WHERE iteration < 20
)
SELECT provider_id, switches_in, switches_out, score FROM scores WHERE iteration = 20
