WITH member_spend AS (
    SELECT m.ab_test_group, s.user_id IS NOT NULL AS buyer, CAST(coalesce(s.spend, 0) AS DOUBLE) AS spend
    FROM (SELECT DISTINCT user_id, ab_test_group FROM experiment_assignments WHERE NOT has_leakage) m
    LEFT JOIN (
        SELECT user_id, sum(CAST(price_usd AS DECIMAL(18, 4))) AS spend
        FROM clean_events WHERE event_type = 'purchase_made' GROUP BY user_id
    ) s USING (user_id)
),
arms AS (
    SELECT ab_test_group, count(*) AS n, count(*) FILTER (WHERE buyer) AS buyers,
           avg(spend) AS mean, CASE WHEN count(*) > 1 THEN var_samp(spend) END AS variance
    FROM member_spend GROUP BY ab_test_group
),
differences AS (
    SELECT a.ab_test_group, a.n AS users, coalesce(c.n, 0) AS control_users,
           a.buyers / a.n - c.buyers / c.n AS conversion,
           (a.buyers + c.buyers) / (a.n + c.n) AS share, 1 / a.n + 1 / c.n AS parts,
           a.mean - c.mean AS revenue, 1.96 * sqrt(a.variance / a.n + c.variance / c.n) AS margin
    FROM arms a LEFT JOIN arms c ON c.ab_test_group = 'control'
    WHERE a.ab_test_group <> 'control'
),
scores AS (
    SELECT *, greatest(abs(conversion) / sqrt(nullif(share * (1 - share) * parts, 0) * 2), 1e-30) AS x
    FROM differences
)
-- The error function as its power series, each term from logarithms of factorials.
SELECT
    ab_test_group, users, control_users, conversion AS conversion_difference,
    CASE WHEN share * (1 - share) > 0 THEN 1 - 2 / sqrt(pi()) * list_sum(list_transform(range(0, 300),
        lambda k: exp((2 * k + 1) * ln(x) + 2 * k * ln(2) + lgamma(k + 1) - lgamma(2 * k + 2) - x * x)))
    END AS conversion_p_value,
    revenue AS revenue_difference_usd, revenue - margin AS revenue_low_usd,
    revenue + margin AS revenue_high_usd
FROM scores
