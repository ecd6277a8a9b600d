WITH s AS (
    SELECT session_id, user_id, min(event_timestamp) AS session_start_time,
           CAST(min(event_timestamp) AS DATE) AS day
    FROM clean_events GROUP BY session_id, user_id
),
inst AS (
    SELECT user_id, min(install_date) AS install_date FROM clean_events
    WHERE event_type = 'session_start' AND install_date IS NOT NULL GROUP BY user_id
)
SELECT s.session_id, s.user_id, s.session_start_time,
       CAST(row_number() OVER w AS INTEGER) AS session_number,
       CASE WHEN i.install_date IS NOT NULL THEN CAST(greatest(datediff('day', i.install_date, s.day), 0) AS INTEGER) END AS days_since_install,
       CAST(coalesce(datediff('day', lag(s.day) OVER w, s.day), 0) AS INTEGER) AS days_since_last_session
FROM s LEFT JOIN inst i USING (user_id)
WINDOW w AS (PARTITION BY s.user_id ORDER BY s.session_start_time, s.session_id)
