-- Per-session metrics over clean events (grain: session, user and five attributes).
session_metrics AS (
    SELECT
        session_id, user_id, segment_id, ab_test_group, country_code, platform, device_type,
        min(event_date) AS event_date,
        min(event_timestamp) AS session_start_time,
        max(event_timestamp) AS session_end_time,
        CAST(epoch(max(event_timestamp)) - epoch(min(event_timestamp)) AS BIGINT) AS session_duration_seconds,
        count(*) AS total_events,
        count(*) FILTER (WHERE event_type = 'level_complete') AS levels_completed,
        count(*) FILTER (WHERE event_type = 'purchase_made') AS purchases_in_session,
        count(*) FILTER (WHERE event_type = 'ad_watched') AS ads_watched,
        CAST(coalesce(sum(CAST(price_usd AS DECIMAL(18, 4))) FILTER (WHERE event_type = 'purchase_made'), 0) AS DOUBLE) AS session_revenue_usd,
        CAST(coalesce(sum(CAST(revenue_usd AS DECIMAL(18, 4))) FILTER (WHERE event_type = 'ad_watched'), 0) AS DOUBLE) AS ad_revenue_usd,
        count(*) FILTER (WHERE event_type = 'purchase_made') > 0 AS had_purchase
    FROM clean_events
    GROUP BY session_id, user_id, segment_id, ab_test_group, country_code, platform, device_type
)
