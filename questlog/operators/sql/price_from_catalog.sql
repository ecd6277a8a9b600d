SELECT e.event_id, e.product_id, c.product_name AS catalog_name, c.product_category AS catalog_category,
       CAST(round(CAST(c.list_price_usd AS DECIMAL(18, 4)) * (1 - coalesce(CAST(e.discount_percentage AS DECIMAL(18, 4)), 0)), 2) AS DOUBLE) AS expected_price_usd,
       CAST(round(CAST(c.list_price_usd AS DECIMAL(18, 4)) * (1 - coalesce(CAST(e.discount_percentage AS DECIMAL(18, 4)), 0)), 2) * 100 AS BIGINT) AS coins_granted
FROM clean_events e LEFT JOIN product_catalog c ON c.product_id = e.product_id
WHERE e.event_type = 'purchase_made'
