WITH long_values AS (
    SELECT 'event_id' AS column_name, event_id AS value FROM clean_events
    UNION ALL SELECT 'event_type', event_type FROM clean_events
    UNION ALL SELECT 'user_id', user_id FROM clean_events
    UNION ALL SELECT 'session_id', session_id FROM clean_events
    UNION ALL SELECT 'event_timestamp', CAST(event_timestamp AS VARCHAR) FROM clean_events
    UNION ALL SELECT 'segment_id', segment_id FROM clean_events
    UNION ALL SELECT 'ab_test_group', ab_test_group FROM clean_events
    UNION ALL SELECT 'country_code', country_code FROM clean_events
    UNION ALL SELECT 'platform', platform FROM clean_events
),
value_counts AS (
    SELECT column_name, value, count(*) AS n FROM long_values GROUP BY 1, 2
)
SELECT
    r.rule_id, r.rule_type, r.column_name,
    CAST(CASE r.rule_type
        WHEN 'not_null' THEN coalesce((SELECT sum(n) FROM value_counts v WHERE v.column_name = r.column_name AND v.value IS NULL), 0)
        WHEN 'unique' THEN (SELECT count(*) FROM value_counts v WHERE v.column_name = r.column_name AND v.value IS NOT NULL AND v.n > 1)
        WHEN 'accepted_values' THEN (SELECT count(*) FROM value_counts v WHERE v.column_name = r.column_name AND v.value IS NOT NULL
                                      AND NOT list_contains(r.accepted_values, v.value))
        ELSE 0 END AS BIGINT) AS failures,
    CASE r.rule_type
        WHEN 'not_null' THEN coalesce((SELECT sum(n) FROM value_counts v WHERE v.column_name = r.column_name AND v.value IS NULL), 0)
        WHEN 'unique' THEN (SELECT count(*) FROM value_counts v WHERE v.column_name = r.column_name AND v.value IS NOT NULL AND v.n > 1)
        WHEN 'accepted_values' THEN (SELECT count(*) FROM value_counts v WHERE v.column_name = r.column_name AND v.value IS NOT NULL
                                      AND NOT list_contains(r.accepted_values, v.value))
        ELSE 0 END = 0 AS passed
FROM quality_rules r
