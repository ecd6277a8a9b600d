SELECT
    event_date AS date, ad_network, ad_format,
    count(*) AS ads,
    count(*) FILTER (WHERE completed) AS completed_ads,
    ((2 * count(*) FILTER (WHERE completed) * 100 * 100 + count(*)) // (2 * count(*))) / 100.0 AS completion_rate_pct,
    CAST(coalesce(sum(CAST(revenue_usd AS DECIMAL(18, 4))), 0) AS DOUBLE) AS revenue_usd
FROM clean_events
WHERE event_type = 'ad_watched'
GROUP BY event_date, ad_network, ad_format
