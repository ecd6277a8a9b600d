SELECT DISTINCT user_id, event_date AS activity_date FROM session_metrics
