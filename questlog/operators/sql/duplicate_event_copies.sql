SELECT event_id, count(*) AS copies, count(DISTINCT landing_date) AS landing_days,
       min(landing_date) AS first_landing_date, max(landing_date) AS last_landing_date
FROM raw_checked WHERE reason IS NULL
GROUP BY event_id HAVING count(*) > 1
