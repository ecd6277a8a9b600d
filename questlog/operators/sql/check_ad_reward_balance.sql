SELECT event_id, user_id, currency_before, currency_after, reward_value, reward_granted
FROM clean_events
WHERE event_type = 'ad_watched' AND completed AND reward_granted AND currency_after < currency_before
