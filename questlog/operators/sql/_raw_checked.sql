-- Landed rows with the first validation rule each breaks (NULL when valid).
raw_checked AS (
    SELECT *,
        CASE
            WHEN event_id IS NULL THEN 'missing_event_id'
            WHEN user_id IS NULL THEN 'missing_user_id'
            WHEN session_id IS NULL THEN 'missing_session_id'
            WHEN event_type IS NULL
                 OR event_type NOT IN ('session_start', 'level_complete', 'purchase_made', 'powerup_used', 'ad_watched')
                THEN 'bad_event_type'
            WHEN event_timestamp IS NULL
                 OR NOT regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 OR try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%SZ') IS NULL
                THEN 'bad_event_timestamp'
        END AS reason
    FROM game_events
)
