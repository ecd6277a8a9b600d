SELECT column_name, event_id
FROM (
    SELECT 'event_id' AS column_name, event_id FROM clean_events WHERE event_id IS NULL
    UNION ALL SELECT 'event_type', event_id FROM clean_events WHERE event_type IS NULL
    UNION ALL SELECT 'user_id', event_id FROM clean_events WHERE user_id IS NULL
    UNION ALL SELECT 'session_id', event_id FROM clean_events WHERE session_id IS NULL
    UNION ALL SELECT 'event_timestamp', event_id FROM clean_events WHERE event_timestamp IS NULL
    UNION ALL SELECT 'segment_id', event_id FROM clean_events WHERE segment_id IS NULL
    UNION ALL SELECT 'ab_test_group', event_id FROM clean_events WHERE ab_test_group IS NULL
    UNION ALL SELECT 'country_code', event_id FROM clean_events WHERE country_code IS NULL
)
