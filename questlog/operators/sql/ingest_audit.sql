SELECT
    landing_date,
    count(*) AS rows_read,
    count(*) FILTER (WHERE reason IS NULL) AS valid_rows,
    count(*) FILTER (WHERE reason IS NOT NULL) AS dropped_rows,
    count(DISTINCT CASE WHEN reason IS NULL THEN event_id END) AS kept_rows,
    count(*) FILTER (WHERE reason IS NULL) - count(DISTINCT CASE WHEN reason IS NULL THEN event_id END) AS duplicate_rows
FROM raw_checked
GROUP BY landing_date
