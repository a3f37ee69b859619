WITH header AS (
    SELECT '2025-09-01' AS data_start, '2026-08-31' AS data_end, '2026-08-10' AS weekly_start,
        '2026-09-06' AS weekly_end, 'PARTNER_A' AS partner_name, 'Partner A' AS partner_display,
        count() AS network_store_count
    FROM ($network_stores)
),
by_period (name, grain, period, record) AS (
    SELECT 'financial', grain, period, to_json(t) FROM ($financial) t
    UNION ALL SELECT 'operational', grain, period, to_json(t) FROM ($operational) t
    UNION ALL SELECT 'failed_orders', grain, period, to_json(t) FROM ($failed_orders) t
    UNION ALL SELECT 'campaigns', grain, period, to_json(t) FROM ($campaigns) t
    UNION ALL SELECT 'acceptance_availability', grain, period, to_json(t) FROM ($quality) t
),
records (section, record_no, record) AS (
    SELECT 'header', 1, to_json(header) FROM header
    UNION ALL
    SELECT grain || '.' || name, row_number() OVER (PARTITION BY grain, name ORDER BY period), record FROM by_period
    UNION ALL
    SELECT grain || '.failed_reasons',
        row_number() OVER (PARTITION BY grain ORDER BY period, cnt DESC, reason NULLS FIRST, actor_type NULLS FIRST),
        to_json(t)
    FROM ($failed_reasons) t
    UNION ALL
    SELECT 'acceptance_current', 1, to_json(t) FROM ($quality_current) t
    UNION ALL
    SELECT 'top_stores',
        row_number() OVER (
            ORDER BY merchant_price_local DESC NULLS LAST, provider_name NULLS FIRST, city_name NULLS FIRST
        ),
        to_json(t)
    FROM ($top_stores) t
    UNION ALL
    SELECT 'network_stores',
        row_number() OVER (ORDER BY provider_name NULLS FIRST, provider_id, city_name NULLS FIRST),
        to_json(t)
    FROM ($network_stores) t
    UNION ALL
    SELECT 'store_weekly', record_no, to_json(t) FROM ($numbered_panel) t
    UNION ALL
    SELECT 'customer_reviews', record_no, to_json(t) FROM ($numbered_reviews) t
),
fields AS (SELECT *, unnest(json_keys(record)) AS field_name FROM records)
SELECT section, record_no, field_name,
    CASE WHEN json_type(record, field_name) <> 'VARCHAR' THEN (record ->> field_name)::DOUBLE END AS number_value,
    CASE WHEN json_type(record, field_name) = 'VARCHAR' THEN record ->> field_name END AS text_value
FROM fields
WHERE field_name NOT IN ('grain', 'record_no')
