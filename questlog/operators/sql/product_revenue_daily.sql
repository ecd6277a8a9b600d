SELECT
    s.date, s.product_id, c.product_category, s.transaction_count, s.buyers, s.total_revenue_usd
FROM (
    SELECT event_date AS date, product_id,
           count(*) AS transaction_count,
           count(DISTINCT user_id) AS buyers,
           CAST(round(coalesce(sum(CAST(price_usd AS DECIMAL(18, 4))), 0), 2) AS DOUBLE) AS total_revenue_usd
    FROM clean_events WHERE event_type = 'purchase_made'
    GROUP BY event_date, product_id
) s
LEFT JOIN product_catalog c ON c.product_id = s.product_id
