WITH visits AS (
    SELECT *, min(month) OVER (PARTITION BY country_code, group_name, user_id) AS cohort
    FROM ($partner_sales)
    WHERE user_id IS NOT NULL
),
cohorts AS (SELECT country_code, group_name, cohort, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY ALL)
SELECT country_code, group_name, strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, month)::INT AS months_since, cohort_users,
    count(DISTINCT user_id) AS active_users, 100 * active_users / cohort_users AS retention_pct
FROM visits JOIN cohorts USING (country_code, group_name, cohort)
GROUP BY country_code, group_name, cohort_month, months_since, cohort_users
