SELECT column_name, value, count(*) AS n_rows
FROM (
    SELECT 'event_type' AS column_name, event_type AS value FROM clean_events
    WHERE event_type NOT IN ('session_start', 'level_complete', 'purchase_made', 'powerup_used', 'ad_watched')
    UNION ALL SELECT 'segment_id', segment_id FROM clean_events
    WHERE segment_id NOT IN ('casual', 'mid-core', 'whale', 'churned')
    UNION ALL SELECT 'ab_test_group', ab_test_group FROM clean_events
    WHERE ab_test_group NOT IN ('control', 'treatment')
    UNION ALL SELECT 'platform', platform FROM clean_events
    WHERE platform NOT IN ('iOS', 'Android', 'web')
)
GROUP BY column_name, value
