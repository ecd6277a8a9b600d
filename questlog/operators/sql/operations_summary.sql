SELECT
    date,
    CAST(sum(dau) AS BIGINT) AS dau,
    CAST(sum(total_sessions) AS BIGINT) AS total_sessions,
    CAST(sum(CAST(total_revenue_usd AS DECIMAL(18, 4))) AS DOUBLE) AS total_revenue_usd,
    ((2 * sum(paid_users) * 10000 + sum(dau)) // (2 * sum(dau))) / 10000.0 AS paid_user_ratio
FROM daily_active_users
GROUP BY date
