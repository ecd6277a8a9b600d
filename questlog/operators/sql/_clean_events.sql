-- Clean events: valid landed rows, earliest-ingested copy per event_id, typed.
valid_rows AS (
    SELECT *
    FROM game_events
    WHERE event_id IS NOT NULL
      AND user_id IS NOT NULL
      AND session_id IS NOT NULL
      AND event_type IN ('session_start', 'level_complete', 'purchase_made', 'powerup_used', 'ad_watched')
      AND regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
      AND try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
),
copies_ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY event_id
               ORDER BY CASE WHEN regexp_full_match(ingestion_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                             THEN try_strptime(ingestion_timestamp, '%Y-%m-%dT%H:%M:%SZ') END ASC NULLS FIRST,
                        landing_date ASC NULLS FIRST,
                        ((event_id IS NOT NULL)::INT
                        + (event_type IS NOT NULL)::INT
                        + (event_timestamp IS NOT NULL)::INT
                        + (session_id IS NOT NULL)::INT
                        + (user_id IS NOT NULL)::INT
                        + (device_type IS NOT NULL)::INT
                        + (platform IS NOT NULL)::INT
                        + (country_code IS NOT NULL)::INT
                        + (segment_id IS NOT NULL)::INT
                        + (ab_test_group IS NOT NULL)::INT
                        + (acquisition_source IS NOT NULL)::INT
                        + (acquisition_campaign_id IS NOT NULL)::INT
                        + (install_date IS NOT NULL)::INT
                        + (level_id IS NOT NULL)::INT
                        + (level_number IS NOT NULL)::INT
                        + (attempt_number IS NOT NULL)::INT
                        + (time_to_complete_seconds IS NOT NULL)::INT
                        + (stars_earned IS NOT NULL)::INT
                        + (boosters_purchased_mid_level IS NOT NULL)::INT
                        + (transaction_id IS NOT NULL)::INT
                        + (product_id IS NOT NULL)::INT
                        + (price_usd IS NOT NULL)::INT
                        + (price_local_currency IS NOT NULL)::INT
                        + (local_currency_code IS NOT NULL)::INT
                        + (is_first_purchase IS NOT NULL)::INT
                        + (discount_percentage IS NOT NULL)::INT
                        + (ad_network IS NOT NULL)::INT
                        + (ad_format IS NOT NULL)::INT
                        + (completed IS NOT NULL)::INT
                        + (reward_granted IS NOT NULL)::INT
                        + (reward_value IS NOT NULL)::INT
                        + (revenue_usd IS NOT NULL)::INT
                        + (currency_before IS NOT NULL)::INT
                        + (currency_after IS NOT NULL)::INT) DESC,
                        event_id ASC NULLS LAST,
                        event_type ASC NULLS LAST,
                        event_timestamp ASC NULLS LAST,
                        session_id ASC NULLS LAST,
                        user_id ASC NULLS LAST,
                        device_type ASC NULLS LAST,
                        platform ASC NULLS LAST,
                        country_code ASC NULLS LAST,
                        segment_id ASC NULLS LAST,
                        ab_test_group ASC NULLS LAST,
                        acquisition_source ASC NULLS LAST,
                        acquisition_campaign_id ASC NULLS LAST,
                        install_date ASC NULLS LAST,
                        level_id ASC NULLS LAST,
                        level_number ASC NULLS LAST,
                        attempt_number ASC NULLS LAST,
                        time_to_complete_seconds ASC NULLS LAST,
                        stars_earned ASC NULLS LAST,
                        boosters_purchased_mid_level ASC NULLS LAST,
                        transaction_id ASC NULLS LAST,
                        product_id ASC NULLS LAST,
                        price_usd ASC NULLS LAST,
                        price_local_currency ASC NULLS LAST,
                        local_currency_code ASC NULLS LAST,
                        is_first_purchase ASC NULLS LAST,
                        discount_percentage ASC NULLS LAST,
                        ad_network ASC NULLS LAST,
                        ad_format ASC NULLS LAST,
                        completed ASC NULLS LAST,
                        reward_granted ASC NULLS LAST,
                        reward_value ASC NULLS LAST,
                        revenue_usd ASC NULLS LAST,
                        currency_before ASC NULLS LAST,
                        currency_after ASC NULLS LAST,
                        purchase_context ASC NULLS LAST,
                        powerup_id ASC NULLS LAST,
                        powerup_cost_coins ASC NULLS LAST,
                        outcome_after_use ASC NULLS LAST,
                        app_version ASC NULLS LAST,
                        os_version ASC NULLS LAST,
                        session_number ASC NULLS LAST,
                        days_since_install ASC NULLS LAST,
                        days_since_last_session ASC NULLS LAST,
                        player_level ASC NULLS LAST,
                        in_game_currency_balance ASC NULLS LAST,
                        lifetime_spend_usd ASC NULLS LAST,
                        is_payer ASC NULLS LAST,
                        connection_type ASC NULLS LAST,
                        score ASC NULLS LAST,
                        boosters_used ASC NULLS LAST,
                        coins_earned ASC NULLS LAST,
                        xp_earned ASC NULLS LAST,
                        player_level_before ASC NULLS LAST,
                        player_level_after ASC NULLS LAST,
                        difficulty_modifier ASC NULLS LAST,
                        product_name ASC NULLS LAST,
                        product_category ASC NULLS LAST,
                        payment_method ASC NULLS LAST,
                        discount_applied ASC NULLS LAST,
                        promo_id ASC NULLS LAST,
                        in_game_currency_before ASC NULLS LAST,
                        in_game_currency_after ASC NULLS LAST,
                        lifetime_purchase_count ASC NULLS LAST,
                        powerup_name ASC NULLS LAST,
                        powerup_source ASC NULLS LAST,
                        level_attempt_number ASC NULLS LAST,
                        used_at_seconds ASC NULLS LAST,
                        inventory_before ASC NULLS LAST,
                        inventory_after ASC NULLS LAST,
                        is_ab_test_powerup ASC NULLS LAST,
                        ad_id ASC NULLS LAST,
                        ad_duration_seconds ASC NULLS LAST,
                        watch_duration_seconds ASC NULLS LAST,
                        reward_type ASC NULLS LAST,
                        is_opted_in ASC NULLS LAST,
                        placement_context ASC NULLS LAST
           ) AS copy_rank
    FROM valid_rows
),
clean_events AS (
    SELECT
        event_id, event_type,
        strptime(event_timestamp, '%Y-%m-%dT%H:%M:%SZ') AS event_timestamp,
        CAST(substr(event_timestamp, 1, 10) AS DATE) AS event_date,
        session_id, user_id, device_type, platform, country_code, segment_id, ab_test_group,
        acquisition_source, acquisition_campaign_id,
        CASE WHEN regexp_full_match(install_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(install_date, '%Y-%m-%d') AS DATE) END AS install_date,
        level_id,
        TRY_CAST(level_number AS INTEGER) AS level_number,
        TRY_CAST(attempt_number AS INTEGER) AS attempt_number,
        TRY_CAST(time_to_complete_seconds AS INTEGER) AS time_to_complete_seconds,
        TRY_CAST(stars_earned AS INTEGER) AS stars_earned,
        boosters_purchased_mid_level,
        transaction_id, product_id, price_usd, price_local_currency, local_currency_code,
        is_first_purchase, discount_percentage,
        ad_network, ad_format, completed, reward_granted,
        TRY_CAST(reward_value AS INTEGER) AS reward_value,
        TRY_CAST(currency_before AS INTEGER) AS currency_before,
        TRY_CAST(currency_after AS INTEGER) AS currency_after,
        revenue_usd,
        purchase_context, powerup_id,
        TRY_CAST(powerup_cost_coins AS INTEGER) AS powerup_cost_coins,
        outcome_after_use
    FROM copies_ranked
    WHERE copy_rank = 1
)
