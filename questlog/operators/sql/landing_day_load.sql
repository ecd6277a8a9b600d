-- The event table after landing day 2026-04-18 is merged into clean_events of all earlier days.
SELECT event_id, event_type,
       CAST(substr(event_timestamp, 1, 10) AS DATE) AS event_date,
       CASE WHEN regexp_full_match(ingestion_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
            THEN try_strptime(ingestion_timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS ingestion_timestamp,
       landing_date = '2026-04-18' AS added
FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
                                 ORDER BY landing_date = '2026-04-18', copy_rank) AS held_rank
    FROM copies_ranked
    WHERE landing_date <= '2026-04-18'
)
WHERE held_rank = 1
