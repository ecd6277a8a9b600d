WITH players AS (
    SELECT level_number, count(DISTINCT user_id) AS players
    FROM clean_events
    WHERE event_type = 'level_complete' AND level_number IS NOT NULL
    GROUP BY level_number
)
SELECT
    p.level_number, p.players, n.players AS next_level_players,
    CASE WHEN n.players IS NOT NULL THEN
        (CASE WHEN p.players - n.players < 0 THEN -1 ELSE 1 END)
        * ((2 * abs(p.players - n.players) * 10000 + p.players) // (2 * p.players)) / 10000.0
    END AS dropoff_rate
FROM players p LEFT JOIN players n ON n.level_number = p.level_number + 1
