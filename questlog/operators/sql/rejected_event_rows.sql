SELECT landing_date, event_id, user_id, event_type, event_timestamp, reason
FROM raw_checked WHERE reason IS NOT NULL
