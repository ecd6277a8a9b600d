WITH s AS (
    SELECT event_date AS date, sum(CAST(session_revenue_usd AS DECIMAL(18, 4))) AS amount
    FROM session_metrics GROUP BY event_date
),
e AS (
    SELECT event_date AS date, coalesce(sum(CAST(price_usd AS DECIMAL(18, 4))), 0) AS amount
    FROM clean_events WHERE event_type = 'purchase_made' GROUP BY event_date
)
SELECT
    coalesce(s.date, e.date) AS date,
    CAST(coalesce(s.amount, 0) AS DOUBLE) AS session_dated_revenue_usd,
    CAST(coalesce(e.amount, 0) AS DOUBLE) AS event_dated_revenue_usd,
    CAST(coalesce(s.amount, 0) - coalesce(e.amount, 0) AS DOUBLE) AS difference_usd
FROM s FULL OUTER JOIN e ON s.date = e.date
