WITH x AS (
    SELECT e.event_id, e.country_code, e.local_currency_code, e.price_local_currency,
           coalesce(r.currency_code, 'USD') AS expected_currency_code,
           round(CAST(e.price_usd AS DECIMAL(18, 4)) * coalesce(CAST(r.rate_per_usd AS DECIMAL(18, 6)), 1), 2) AS expected
    FROM clean_events e LEFT JOIN country_rates r ON r.country_code = e.country_code
    WHERE e.event_type = 'purchase_made'
)
SELECT event_id, country_code, local_currency_code, expected_currency_code, price_local_currency,
       CAST(expected AS DOUBLE) AS expected_price_local
FROM x
WHERE local_currency_code IS NULL OR local_currency_code <> expected_currency_code
   OR price_local_currency IS NULL OR expected IS NULL
   OR abs(CAST(price_local_currency AS DECIMAL(18, 4)) - expected) > 0.01
