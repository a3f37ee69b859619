-- Each section gets one row of nulls besides its real ones, so that an empty section still shows its columns.
WITH section_rows (section, record) AS (
    SELECT 'financial_monthly', to_json(r) FROM (SELECT *, true AS real FROM ($financial_monthly) UNION ALL BY NAME SELECT false AS real) r
    UNION ALL SELECT 'operational_monthly', to_json(r) FROM (SELECT *, true AS real FROM ($operational_monthly) UNION ALL BY NAME SELECT false AS real) r
    UNION ALL SELECT 'failed_orders_monthly', to_json(r) FROM (SELECT *, true AS real FROM ($failed_orders_monthly) UNION ALL BY NAME SELECT false AS real) r
    UNION ALL SELECT 'failed_reasons_monthly', to_json(r) FROM (SELECT *, true AS real FROM ($failed_reasons_monthly) UNION ALL BY NAME SELECT false AS real) r
    UNION ALL SELECT 'campaigns_monthly', to_json(r) FROM (SELECT *, true AS real FROM ($campaigns_monthly) UNION ALL BY NAME SELECT false AS real) r
    UNION ALL SELECT 'quality_monthly', to_json(r) FROM (SELECT *, true AS real FROM ($quality_monthly) UNION ALL BY NAME SELECT false AS real) r
    UNION ALL SELECT 'financial_weekly', to_json(r) FROM (SELECT *, true AS real FROM ($financial_weekly) UNION ALL BY NAME SELECT false AS real) r
    UNION ALL SELECT 'operational_weekly', to_json(r) FROM (SELECT *, true AS real FROM ($operational_weekly) UNION ALL BY NAME SELECT false AS real) r
    UNION ALL SELECT 'failed_orders_weekly', to_json(r) FROM (SELECT *, true AS real FROM ($failed_orders_weekly) UNION ALL BY NAME SELECT false AS real) r
    UNION ALL SELECT 'failed_reasons_weekly', to_json(r) FROM (SELECT *, true AS real FROM ($failed_reasons_weekly) UNION ALL BY NAME SELECT false AS real) r
    UNION ALL SELECT 'campaigns_weekly', to_json(r) FROM (SELECT *, true AS real FROM ($campaigns_weekly) UNION ALL BY NAME SELECT false AS real) r
    UNION ALL SELECT 'quality_weekly', to_json(r) FROM (SELECT *, true AS real FROM ($quality_weekly) UNION ALL BY NAME SELECT false AS real) r
    UNION ALL SELECT 'quality_current', to_json(r) FROM (SELECT *, true AS real FROM ($quality_current) UNION ALL BY NAME SELECT false AS real) r
    UNION ALL SELECT 'top_stores', to_json(r) FROM (SELECT *, true AS real FROM ($top_stores) UNION ALL BY NAME SELECT false AS real) r
    UNION ALL SELECT 'network_stores', to_json(r) FROM (SELECT *, true AS real FROM ($network_stores) UNION ALL BY NAME SELECT false AS real) r
    UNION ALL SELECT 'store_weekly', to_json(r) FROM (SELECT *, true AS real FROM ($store_weekly) UNION ALL BY NAME SELECT false AS real) r
    UNION ALL SELECT 'store_quality_weekly', to_json(r) FROM (SELECT *, true AS real FROM ($store_quality_weekly) UNION ALL BY NAME SELECT false AS real) r
    UNION ALL SELECT 'store_ratings_weekly', to_json(r) FROM (SELECT *, true AS real FROM ($store_ratings_weekly) UNION ALL BY NAME SELECT false AS real) r
    UNION ALL SELECT 'customer_reviews', to_json(r) FROM (SELECT *, true AS real FROM ($customer_reviews) UNION ALL BY NAME SELECT false AS real) r
    UNION ALL SELECT 'store_panel', to_json(r) FROM (SELECT *, true AS real FROM ($store_panel) UNION ALL BY NAME SELECT false AS real) r),
cells AS (SELECT section, (record ->> 'real')::BOOLEAN AS real, unnest(json_keys(record)) AS column_name, record FROM section_rows)
SELECT section, column_name, count(*) FILTER (real) AS row_count, count(record ->> column_name) AS value_count,
    sum(CASE json_type(record, column_name) WHEN 'VARCHAR' THEN length(record ->> column_name) ELSE (record ->> column_name)::DOUBLE END) AS value_total
FROM cells
WHERE column_name != 'real'
GROUP BY section, column_name
