SELECT event_id, session_id, event_type, event_timestamp, event_date,
       row_number() OVER (ORDER BY event_timestamp, event_id) AS seq
FROM clean_events
WHERE user_id = (
    SELECT user_id FROM clean_events GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
)
