WITH p AS (
    SELECT event_id, user_id, transaction_id, event_timestamp, is_first_purchase,
           CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) AS INTEGER) AS purchase_rank,
           count(*) OVER (PARTITION BY user_id) AS total_purchases,
           count(*) FILTER (WHERE is_first_purchase) OVER (PARTITION BY user_id) AS first_purchase_flag_count
    FROM clean_events WHERE event_type = 'purchase_made'
)
SELECT *, CASE WHEN first_purchase_flag_count > 1 THEN 'multiple_first_purchase_flags'
               ELSE 'first_purchase_not_flagged' END AS violation_type
FROM p
WHERE first_purchase_flag_count > 1
   OR (purchase_rank = 1 AND is_first_purchase = false)
