SELECT session_id, user_id, session_start, session_end, duration_seconds,
       ((2 * duration_seconds * 100 + 3600) // (2 * 3600)) / 100.0 AS duration_hours,
       total_events
FROM (
    SELECT session_id, user_id,
           min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
           CAST(epoch(max(event_timestamp)) - epoch(min(event_timestamp)) AS BIGINT) AS duration_seconds,
           count(*) AS total_events
    FROM clean_events GROUP BY session_id, user_id
)
WHERE duration_seconds > 86400
