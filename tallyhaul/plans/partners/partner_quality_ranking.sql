WITH matched AS (
    SELECT *, strftime(metric_timestamp_local, '%Y-%m') AS period
    FROM store_weekly_metrics JOIN ($partner_catalogue) USING (provider_id)
    WHERE period IS NOT NULL
),
partners AS (
    SELECT country_code, group_name, period, $availability_rate AS availability_rate FROM matched GROUP BY ALL
),
countries AS (SELECT country_code, period, $availability_rate AS country_availability_rate FROM matched GROUP BY ALL)
SELECT *,
    CASE WHEN availability_rate IS NOT NULL THEN
        rank() OVER (PARTITION BY country_code, period ORDER BY availability_rate DESC NULLS LAST)
    END AS availability_rank
FROM partners JOIN countries USING (country_code, period)
