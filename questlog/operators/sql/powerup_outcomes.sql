WITH uses AS (
    SELECT
        powerup_id,
        count(*) AS uses,
        count(DISTINCT user_id) AS players,
        CAST(coalesce(sum(powerup_cost_coins), 0) AS BIGINT) AS coins_spent,
        count(*) FILTER (WHERE outcome_after_use = 'level_complete') AS completed_uses,
        count(*) FILTER (WHERE outcome_after_use = 'level_fail') AS failed_uses
    FROM clean_events
    WHERE event_type = 'powerup_used'
    GROUP BY powerup_id
)
SELECT *,
    CASE WHEN completed_uses + failed_uses > 0
         THEN ((2 * completed_uses * 10000 + completed_uses + failed_uses)
               // (2 * (completed_uses + failed_uses))) / 100.0 END AS completion_rate_pct
FROM uses
