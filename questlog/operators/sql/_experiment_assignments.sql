-- Experiment assignments per user, arm and segment, with leakage across arms.
experiment_assignments AS (
    SELECT
        a.user_id, a.ab_test_group, a.segment_id,
        min(a.event_date) AS first_seen_in_experiment,
        any_value(l.n_arms) > 1 AS has_leakage
    FROM clean_events a
    JOIN (
        SELECT user_id, count(DISTINCT ab_test_group) AS n_arms
        FROM clean_events WHERE ab_test_group IS NOT NULL GROUP BY user_id
    ) l ON l.user_id = a.user_id
    WHERE a.ab_test_group IS NOT NULL
    GROUP BY a.user_id, a.ab_test_group, a.segment_id
)
