-- User profiles from sessions, first-touch install and first purchase.
profile_installs AS (
    SELECT user_id, install_date, acquisition_source, acquisition_campaign_id
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) AS rn
        FROM clean_events
        WHERE event_type = 'session_start' AND install_date IS NOT NULL
    ) WHERE rn = 1
),
profile_first_purchase AS (
    SELECT user_id, min(event_date) AS first_purchase_date
    FROM clean_events WHERE event_type = 'purchase_made' GROUP BY user_id
),
user_profiles AS (
    SELECT
        p.user_id, p.segment_id, p.ab_test_group, p.country_code, p.platform, p.device_type,
        i.install_date, i.acquisition_source, i.acquisition_campaign_id,
        p.first_seen_date, p.last_seen_date, p.total_sessions, p.total_time_seconds,
        p.lifetime_spend_usd, p.is_payer, f.first_purchase_date
    FROM (
        SELECT user_id, segment_id, ab_test_group, country_code, platform, device_type,
               min(event_date) AS first_seen_date, max(event_date) AS last_seen_date,
               count(DISTINCT session_id) AS total_sessions,
               CAST(sum(session_duration_seconds) AS BIGINT) AS total_time_seconds,
               CAST(round(sum(CAST(session_revenue_usd AS DECIMAL(18, 4))), 2) AS DOUBLE) AS lifetime_spend_usd,
               bool_or(had_purchase) AS is_payer
        FROM session_metrics
        GROUP BY user_id, segment_id, ab_test_group, country_code, platform, device_type
    ) p
    LEFT JOIN profile_installs i USING (user_id)
    LEFT JOIN profile_first_purchase f USING (user_id)
)
