SELECT e.event_id, e.country_code,
       coalesce(r.currency_code, 'USD') AS expected_currency_code,
       CAST(round(CAST(e.price_usd AS DECIMAL(18, 4)) * coalesce(CAST(r.rate_per_usd AS DECIMAL(18, 6)), 1), 2) AS DOUBLE) AS expected_price_local
FROM clean_events e LEFT JOIN country_rates r ON r.country_code = e.country_code
WHERE e.event_type = 'purchase_made'
