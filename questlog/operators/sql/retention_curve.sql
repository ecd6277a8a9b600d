SELECT
    days_since_install,
    CAST(sum(retained_users) AS BIGINT) AS retained_users,
    CAST((SELECT sum(cohort_size) FROM cohort_retention WHERE days_since_install = 0) AS BIGINT) AS total_cohort_users,
    ((2 * sum(retained_users) * 100 * 100 + (SELECT sum(cohort_size) FROM cohort_retention WHERE days_since_install = 0))
        // (2 * (SELECT sum(cohort_size) FROM cohort_retention WHERE days_since_install = 0))) / 100.0 AS retention_rate_pct
FROM cohort_retention
GROUP BY days_since_install
