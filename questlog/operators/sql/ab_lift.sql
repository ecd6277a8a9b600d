WITH ctl AS (
    SELECT max(conversion_rate_pct) AS rate FROM ab_test_results WHERE ab_test_group = 'control'
)
SELECT
    r.ab_test_group, r.conversion_rate_pct,
    (SELECT rate FROM ctl) AS control_conversion_rate_pct,
    CAST(round(CAST(r.conversion_rate_pct AS DECIMAL(18, 4)) - CAST((SELECT rate FROM ctl) AS DECIMAL(18, 4)), 4) AS DOUBLE) AS absolute_lift_pct,
    CASE WHEN (SELECT rate FROM ctl) > 0 THEN
        (CASE WHEN r.conversion_rate_pct < (SELECT rate FROM ctl) THEN -1 ELSE 1 END)
        * ((2 * abs(CAST(round(r.conversion_rate_pct * 10000) AS HUGEINT) - CAST(round((SELECT rate FROM ctl) * 10000) AS HUGEINT)) * 10000
            + CAST(round((SELECT rate FROM ctl) * 10000) AS HUGEINT))
           // (2 * CAST(round((SELECT rate FROM ctl) * 10000) AS HUGEINT))) / 10000.0
    END AS relative_lift
FROM ab_test_results r
WHERE r.ab_test_group <> 'control'
