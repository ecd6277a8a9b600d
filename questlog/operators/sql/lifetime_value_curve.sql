WITH installs AS (
    SELECT DISTINCT user_id, install_date, acquisition_source
    FROM user_profiles WHERE install_date IS NOT NULL
),
span AS (SELECT min(event_date) AS low, max(event_date) AS high FROM clean_events),
players AS (
    SELECT i.*, d.n
    FROM installs i, span, (VALUES (0), (1), (7), (14), (30)) d(n)
    WHERE low <= install_date AND install_date + d.n <= high
),
player_values AS (
    SELECT p.user_id, p.install_date, p.acquisition_source, p.n, coalesce(sum(CAST(
        CASE e.event_type WHEN 'purchase_made' THEN e.price_usd ELSE e.revenue_usd END
        AS DECIMAL(18, 4))), 0) AS amount
    FROM players p LEFT JOIN clean_events e
      ON e.user_id = p.user_id AND e.event_type IN ('purchase_made', 'ad_watched')
     AND e.event_date <= p.install_date + p.n
    GROUP BY ALL
)
SELECT
    CAST(date_trunc('week', install_date) AS DATE) AS install_week, acquisition_source,
    n AS days_since_install, count(*) AS players,
    CAST(round(sum(amount), 2) AS DOUBLE) AS revenue_usd,
    sign(sum(amount)) * ((2 * CAST(abs(sum(amount)) * 10000 AS HUGEINT) + count(*)) // (2 * count(*))) / 10000.0
        AS revenue_per_player
FROM player_values
GROUP BY 1, 2, 3
