WITH worded AS (
    SELECT country_code, group_name, rating_value IN (1, 2) AS low, rating_value IN (4, 5) AS high,
        list_distinct(regexp_extract_all(lower(comment), '[\pL\pM]+')) AS terms
    FROM rating_history JOIN ($partner_catalogue) USING (provider_id)
    WHERE ignore_rating IS NOT TRUE AND len(terms) > 0
),
totals AS (
    SELECT country_code, group_name, count() FILTER (low) AS all_low, count() FILTER (high) AS all_high
    FROM worded GROUP BY ALL
),
counts AS (
    SELECT country_code, group_name, term, count() FILTER (low) AS low_reviews, count() FILTER (high) AS high_reviews
    FROM (SELECT *, unnest(terms) AS term FROM worded) GROUP BY ALL
)
SELECT country_code, group_name, term,
    row_number() OVER (PARTITION BY country_code, group_name ORDER BY low_reviews DESC, term) AS term_rank,
    low_reviews, high_reviews
FROM counts JOIN totals USING (country_code, group_name)
WHERE low_reviews >= 2 AND low_reviews * all_high >= 2 * high_reviews * all_low
QUALIFY term_rank <= 20
