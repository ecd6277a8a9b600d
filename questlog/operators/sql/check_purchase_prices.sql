SELECT transaction_id, price_local_currency, local_currency_code, discount_percentage
FROM clean_events
WHERE event_type = 'purchase_made' AND price_local_currency <= 0
