SELECT event_id, user_id, session_id, purchase_context,
       levels_before, ads_before, powerups_before, previous_event_type, seconds_since_previous
FROM (
    SELECT *,
        count(*) FILTER (WHERE event_type = 'level_complete') OVER earlier AS levels_before,
        count(*) FILTER (WHERE event_type = 'ad_watched') OVER earlier AS ads_before,
        count(*) FILTER (WHERE event_type = 'powerup_used') OVER earlier AS powerups_before,
        last_value(event_type) OVER earlier AS previous_event_type,
        CAST(epoch(event_timestamp) - epoch(last_value(event_timestamp) OVER earlier) AS BIGINT)
            AS seconds_since_previous
    FROM clean_events
    WINDOW earlier AS (PARTITION BY session_id, user_id ORDER BY event_timestamp, event_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
WHERE event_type = 'purchase_made'
