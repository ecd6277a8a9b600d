-- Daily active users per session start day and country.
daily_active_users AS (
    SELECT
        event_date AS date, country_code,
        count(DISTINCT user_id) AS dau,
        count(DISTINCT session_id) AS total_sessions,
        count(DISTINCT CASE WHEN had_purchase THEN user_id END) AS paid_users,
        CASE WHEN count(*) > 0 THEN ((2 * CAST(sum(session_duration_seconds) AS HUGEINT) * 100 + count(*)) // (2 * count(*))) / 100.0 END
            AS avg_session_duration_seconds,
        CAST(sum(CAST(session_revenue_usd AS DECIMAL(18, 4))) AS DOUBLE) AS total_revenue_usd,
        CAST(sum(CAST(ad_revenue_usd AS DECIMAL(18, 4))) AS DOUBLE) AS total_ad_revenue_usd
    FROM session_metrics
    GROUP BY event_date, country_code
)
