SELECT *
FROM session_metrics
WHERE user_id = (SELECT user_id FROM clean_events GROUP BY user_id
                 ORDER BY count(*) DESC, user_id LIMIT 1)
