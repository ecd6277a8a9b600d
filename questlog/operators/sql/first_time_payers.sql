SELECT event_date AS date, count(*) AS first_time_payers
FROM (
    SELECT event_date, row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) AS rn
    FROM clean_events WHERE event_type = 'purchase_made'
) WHERE rn = 1
GROUP BY event_date
