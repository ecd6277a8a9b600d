SELECT
    (SELECT count(*) FROM raw_checked WHERE reason IS NULL) AS valid_rows,
    (SELECT count(*) FROM clean_events) AS earliest_copy_rows,
    (SELECT count(DISTINCT event_id) FROM raw_checked WHERE reason IS NULL) AS any_copy_rows,
    (SELECT count(*) FROM clean_events) = (SELECT count(DISTINCT event_id) FROM raw_checked WHERE reason IS NULL) AS counts_equal
