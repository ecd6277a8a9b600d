SELECT e.transaction_id, e.country_code, e.local_currency_code
FROM clean_events e
WHERE e.event_type = 'purchase_made'
  AND NOT EXISTS (
      SELECT 1 FROM country_rates r
      WHERE NOT coalesce(
          (e.country_code IS NOT NULL AND e.country_code <> r.country_code)
          OR (e.local_currency_code IS NOT NULL AND e.local_currency_code <> r.currency_code),
          false)
  )
