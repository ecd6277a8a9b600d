WITH days AS (
    SELECT CAST(d AS DATE) AS date FROM range(DATE '2026-02-02', DATE '2026-06-22', INTERVAL 1 DAY) t(d)
),
vol AS (
    SELECT substr(object_key, 13, 10) AS day, count(*) AS n, sum(size_bytes) AS b
    FROM landing_files
    WHERE regexp_matches(object_key, '^events/date=[0-9]{4}-[0-9]{2}-[0-9]{2}/')
    GROUP BY 1
)
SELECT d.date, CAST(coalesce(v.n, 0) AS BIGINT) AS file_count, CAST(coalesce(v.b, 0) AS BIGINT) AS total_bytes,
       coalesce(v.n, 0) >= 1 AS ready
FROM days d LEFT JOIN vol v ON v.day = strftime(d.date, '%Y-%m-%d')
