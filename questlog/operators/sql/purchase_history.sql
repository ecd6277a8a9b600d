SELECT event_id, user_id,
       CAST(row_number() OVER w AS INTEGER) AS purchase_number,
       row_number() OVER w = 1 AS true_first_purchase,
       CAST(round(sum(coalesce(CAST(price_usd AS DECIMAL(18, 4)), 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS running_spend_usd
FROM clean_events
WHERE event_type = 'purchase_made'
WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp, event_id)
