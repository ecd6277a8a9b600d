WITH days AS (
    SELECT CAST(d AS DATE) AS date FROM range(DATE '2026-02-02', DATE '2026-06-22', INTERVAL 1 DAY) t(d)
),
vol AS (
    SELECT substr(object_key, 13, 10) AS day, sum(size_bytes) AS b
    FROM landing_files
    WHERE regexp_matches(object_key, '^events/date=[0-9]{4}-[0-9]{2}-[0-9]{2}/')
    GROUP BY 1
),
x AS (
    SELECT d.date,
           CAST(coalesce(t.b, 0) AS BIGINT) AS today_bytes,
           CAST(coalesce(y.b, 0) AS BIGINT) AS yesterday_bytes
    FROM days d
    LEFT JOIN vol t ON t.day = strftime(d.date, '%Y-%m-%d')
    LEFT JOIN vol y ON y.day = strftime(d.date - INTERVAL 1 DAY, '%Y-%m-%d')
)
SELECT date, today_bytes, yesterday_bytes,
       CASE WHEN yesterday_bytes <> 0 THEN
           (CASE WHEN yesterday_bytes - today_bytes < 0 THEN -1 ELSE 1 END)
           * ((2 * abs(CAST(yesterday_bytes AS HUGEINT) - today_bytes) * 10000 + yesterday_bytes) // (2 * CAST(yesterday_bytes AS HUGEINT))) / 10000.0
       END AS drop_pct,
       CASE WHEN yesterday_bytes = 0 THEN 'skipped'
            WHEN (yesterday_bytes - today_bytes) * 10 > yesterday_bytes * 3 THEN 'alert'
            ELSE 'ok' END AS status
FROM x
