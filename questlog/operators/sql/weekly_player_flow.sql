WITH player_weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM session_metrics
),
weeks AS (
    SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week
    FROM player_weeks
),
players AS (
    SELECT user_id, min(week) AS first_week FROM player_weeks GROUP BY user_id
),
states AS (
    SELECT w.week, p.first_week, now.user_id IS NOT NULL AS active, old.user_id IS NOT NULL AS before
    FROM weeks w CROSS JOIN players p
    LEFT JOIN player_weeks now ON now.user_id = p.user_id AND now.week = w.week
    LEFT JOIN player_weeks old ON old.user_id = p.user_id AND old.week = w.week - 7
)
SELECT
    week,
    count(*) FILTER (WHERE active) AS active_players,
    count(*) FILTER (WHERE active AND first_week = week) AS new_players,
    count(*) FILTER (WHERE active AND before) AS stayed_players,
    count(*) FILTER (WHERE active AND NOT before AND first_week < week) AS returned_players,
    count(*) FILTER (WHERE before AND NOT active) AS lapsed_players
FROM states
GROUP BY week
