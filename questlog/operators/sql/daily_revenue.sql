WITH per_user AS (
    SELECT event_date, user_id, count(*) AS n, sum(CAST(price_usd AS DECIMAL(18, 4))) AS rev
    FROM clean_events WHERE event_type = 'purchase_made'
    GROUP BY event_date, user_id
),
per_day AS (
    SELECT event_date AS date,
           count(*) AS paying_users,
           CAST(sum(n) AS BIGINT) AS transaction_count,
           coalesce(sum(rev), 0) AS rev,
           count(*) FILTER (WHERE n = 1 AND rev > 0) AS new_payers
    FROM per_user GROUP BY event_date
),
day_dau AS (
    SELECT date, sum(dau) AS dau FROM daily_active_users GROUP BY date
)
SELECT
    d.date, d.paying_users, d.transaction_count,
    CAST(round(d.rev, 2) AS DOUBLE) AS total_revenue_usd,
    ((2 * CAST(d.rev * 10000 AS HUGEINT) * 10000 + d.paying_users * 10000) // (2 * d.paying_users * 10000)) / 10000.0 AS arppu,
    d.new_payers,
    CASE WHEN a.dau > 0 THEN
        ((2 * CAST(round(d.rev, 2) * 100 AS HUGEINT) * 10000 + a.dau * 100) // (2 * a.dau * 100)) / 10000.0
    END AS arpu
FROM per_day d LEFT JOIN day_dau a USING (date)
