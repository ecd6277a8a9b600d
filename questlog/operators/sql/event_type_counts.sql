SELECT event_type, count(*) AS event_count FROM clean_events GROUP BY event_type
