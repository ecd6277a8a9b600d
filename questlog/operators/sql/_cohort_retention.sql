-- Exact-day retention by weekly cohort of first session day.
user_days AS (
    SELECT DISTINCT user_id, event_date FROM session_metrics
),
user_day0 AS (
    SELECT user_id, min(event_date) AS day0 FROM user_days GROUP BY user_id
),
cohort_sizes AS (
    SELECT CAST(date_trunc('week', day0) AS DATE) AS cohort_week, count(*) AS cohort_size
    FROM user_day0 GROUP BY 1
),
cohort_retention AS (
    SELECT
        c.cohort_week, r.days_since_install, c.cohort_size, r.retained_users,
        ((2 * r.retained_users * 100 * 100 + c.cohort_size) // (2 * c.cohort_size)) / 100.0 AS retention_rate_pct
    FROM (
        SELECT CAST(date_trunc('week', f.day0) AS DATE) AS cohort_week,
               CAST(datediff('day', f.day0, d.event_date) AS INTEGER) AS days_since_install,
               count(DISTINCT d.user_id) AS retained_users
        FROM user_days d JOIN user_day0 f USING (user_id)
        WHERE datediff('day', f.day0, d.event_date) IN (0, 1, 7, 14, 30)
        GROUP BY 1, 2
    ) r
    JOIN cohort_sizes c USING (cohort_week)
)
