WITH x AS (
    SELECT e.event_id, e.product_id, e.price_usd, c.product_id AS known,
           round(CAST(c.list_price_usd AS DECIMAL(18, 4)) * (1 - coalesce(CAST(e.discount_percentage AS DECIMAL(18, 4)), 0)), 2) AS expected
    FROM clean_events e LEFT JOIN product_catalog c ON c.product_id = e.product_id
    WHERE e.event_type = 'purchase_made'
)
SELECT event_id, product_id, price_usd, CAST(expected AS DOUBLE) AS expected_price_usd,
       CASE WHEN known IS NULL THEN 'unknown_product' ELSE 'price_mismatch' END AS reason
FROM x
WHERE known IS NULL OR price_usd IS NULL OR abs(CAST(price_usd AS DECIMAL(18, 4)) - expected) > 0.005
