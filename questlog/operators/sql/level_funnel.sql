SELECT
    level_number, level_id,
    count(*) AS total_attempts,
    count(DISTINCT user_id) AS unique_players,
    CASE WHEN count(attempt_number) > 0 THEN ((2 * sum(attempt_number) * 100 + count(attempt_number)) // (2 * count(attempt_number))) / 100.0 END AS avg_attempts_to_complete,
    CASE WHEN count(time_to_complete_seconds) > 0 THEN ((2 * sum(time_to_complete_seconds) * 100 + count(time_to_complete_seconds)) // (2 * count(time_to_complete_seconds))) / 100.0 END AS avg_time_seconds,
    CASE WHEN count(stars_earned) > 0 THEN ((2 * sum(stars_earned) * 100 + count(stars_earned)) // (2 * count(stars_earned))) / 100.0 END AS avg_stars,
    count(*) FILTER (WHERE boosters_purchased_mid_level) AS mid_level_purchases,
    ((2 * count(*) FILTER (WHERE boosters_purchased_mid_level) * 100 * 100 + count(*)) // (2 * count(*))) / 100.0 AS booster_purchase_rate_pct
FROM clean_events
WHERE event_type = 'level_complete'
GROUP BY level_number, level_id
