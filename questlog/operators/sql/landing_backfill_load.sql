-- All columns of clean_events in their types.
SELECT
    event_id,
    event_type,
    strptime(event_timestamp, '%Y-%m-%dT%H:%M:%SZ') AS event_timestamp,
    CASE WHEN regexp_full_match(ingestion_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
         THEN try_strptime(ingestion_timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS ingestion_timestamp,
    CAST(substr(event_timestamp, 1, 10) AS DATE) AS event_date,
    session_id,
    user_id,
    device_type,
    platform,
    country_code,
    app_version,
    os_version,
    segment_id,
    ab_test_group,
    TRY_CAST(trunc(session_number) AS INTEGER) AS session_number,
    TRY_CAST(trunc(days_since_install) AS INTEGER) AS days_since_install,
    TRY_CAST(trunc(days_since_last_session) AS INTEGER) AS days_since_last_session,
    acquisition_source,
    acquisition_campaign_id,
    TRY_CAST(trunc(player_level) AS INTEGER) AS player_level,
    TRY_CAST(trunc(in_game_currency_balance) AS INTEGER) AS in_game_currency_balance,
    lifetime_spend_usd,
    is_payer,
    CASE WHEN regexp_full_match(install_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(install_date, '%Y-%m-%d') AS DATE) END AS install_date,
    connection_type,
    level_id,
    TRY_CAST(trunc(level_number) AS INTEGER) AS level_number,
    TRY_CAST(trunc(attempt_number) AS INTEGER) AS attempt_number,
    TRY_CAST(trunc(time_to_complete_seconds) AS INTEGER) AS time_to_complete_seconds,
    TRY_CAST(trunc(score) AS INTEGER) AS score,
    TRY_CAST(trunc(stars_earned) AS INTEGER) AS stars_earned,
    boosters_used,
    boosters_purchased_mid_level,
    TRY_CAST(trunc(coins_earned) AS INTEGER) AS coins_earned,
    TRY_CAST(trunc(xp_earned) AS INTEGER) AS xp_earned,
    TRY_CAST(trunc(player_level_before) AS INTEGER) AS player_level_before,
    TRY_CAST(trunc(player_level_after) AS INTEGER) AS player_level_after,
    difficulty_modifier,
    transaction_id,
    product_id,
    product_name,
    product_category,
    price_usd,
    price_local_currency,
    local_currency_code,
    payment_method,
    is_first_purchase,
    purchase_context,
    discount_applied,
    discount_percentage,
    promo_id,
    TRY_CAST(trunc(in_game_currency_before) AS INTEGER) AS in_game_currency_before,
    TRY_CAST(trunc(in_game_currency_after) AS INTEGER) AS in_game_currency_after,
    TRY_CAST(trunc(lifetime_purchase_count) AS INTEGER) AS lifetime_purchase_count,
    powerup_id,
    powerup_name,
    powerup_source,
    TRY_CAST(trunc(powerup_cost_coins) AS INTEGER) AS powerup_cost_coins,
    TRY_CAST(trunc(level_attempt_number) AS INTEGER) AS level_attempt_number,
    TRY_CAST(trunc(used_at_seconds) AS INTEGER) AS used_at_seconds,
    outcome_after_use,
    TRY_CAST(trunc(inventory_before) AS INTEGER) AS inventory_before,
    TRY_CAST(trunc(inventory_after) AS INTEGER) AS inventory_after,
    is_ab_test_powerup,
    ad_id,
    ad_network,
    ad_format,
    TRY_CAST(trunc(ad_duration_seconds) AS INTEGER) AS ad_duration_seconds,
    TRY_CAST(trunc(watch_duration_seconds) AS INTEGER) AS watch_duration_seconds,
    completed,
    reward_granted,
    reward_type,
    TRY_CAST(trunc(reward_value) AS INTEGER) AS reward_value,
    placement_context,
    is_opted_in,
    revenue_usd,
    TRY_CAST(trunc(currency_before) AS INTEGER) AS currency_before,
    TRY_CAST(trunc(currency_after) AS INTEGER) AS currency_after
FROM copies_ranked
WHERE copy_rank = 1
