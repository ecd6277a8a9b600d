SELECT 'events' AS table_name, event_id AS key_value, count(*) AS n_rows
FROM clean_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'sessions', session_id, count(*)
FROM session_metrics WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1
UNION ALL
SELECT 'user_profiles', user_id, count(*)
FROM user_profiles WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
