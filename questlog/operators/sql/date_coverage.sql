SELECT min(event_date) AS earliest_date, max(event_date) AS latest_date, count(DISTINCT event_date) AS total_days
FROM clean_events
