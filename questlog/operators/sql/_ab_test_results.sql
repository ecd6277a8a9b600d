-- Experiment results per arm without leaked users.
ab_members AS (
    SELECT DISTINCT user_id, ab_test_group FROM experiment_assignments WHERE NOT has_leakage
),
ab_spend AS (
    SELECT user_id, count(*) AS n_purchases, sum(CAST(price_usd AS DECIMAL(18, 4))) AS spend
    FROM clean_events WHERE event_type = 'purchase_made' GROUP BY user_id
),
ab_test_results AS (
    SELECT
        m.ab_test_group,
        count(*) AS total_users,
        count(*) FILTER (WHERE s.n_purchases > 0) AS converted_users,
        ((2 * count(*) FILTER (WHERE s.n_purchases > 0) * 100 * 10000 + count(*)) // (2 * count(*))) / 10000.0 AS conversion_rate_pct,
        ((2 * CAST(coalesce(sum(s.spend), 0) * 10000 AS HUGEINT) * 10000 + count(*) * 10000) // (2 * count(*) * 10000)) / 10000.0 AS avg_revenue_per_user,
        CAST(round(coalesce(sum(s.spend), 0), 2) AS DOUBLE) AS total_revenue_usd,
        (SELECT count(DISTINCT user_id) FROM experiment_assignments WHERE has_leakage) AS leakage_users
    FROM ab_members m LEFT JOIN ab_spend s USING (user_id)
    GROUP BY m.ab_test_group
)
