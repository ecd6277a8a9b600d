SELECT landing_date,
       CAST(datediff('day', CAST(substr(event_timestamp, 1, 10) AS DATE), CAST(landing_date AS DATE)) AS INTEGER) AS days_late,
       count(*) AS rows
FROM raw_checked WHERE reason IS NULL
GROUP BY 1, 2
