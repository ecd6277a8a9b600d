SELECT
    event_date AS date, country_code,
    count(DISTINCT user_id) AS paying_users,
    count(*) AS transaction_count,
    CAST(round(coalesce(sum(CAST(price_usd AS DECIMAL(18, 4))), 0), 2) AS DOUBLE) AS total_revenue_usd
FROM clean_events
WHERE event_type = 'purchase_made'
GROUP BY event_date, country_code
