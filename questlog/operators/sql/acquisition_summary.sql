WITH users AS (
    SELECT user_id, min(install_date) AS install_date, min(acquisition_source) AS acquisition_source,
           bool_or(is_payer) AS is_payer, sum(CAST(lifetime_spend_usd AS DECIMAL(18, 4))) AS spend
    FROM user_profiles GROUP BY user_id
)
SELECT
    CAST(date_trunc('week', install_date) AS DATE) AS install_week, acquisition_source,
    count(*) AS users,
    count(*) FILTER (WHERE is_payer) AS payers,
    CAST(round(sum(spend), 2) AS DOUBLE) AS lifetime_spend_usd
FROM users
GROUP BY 1, 2
