WITH sorted AS (
    SELECT job_level, job_type, count(*) AS job_count, list(duration::INT ORDER BY duration) AS days
    FROM dated_postings
    WHERE duration IS NOT NULL AND job_level IS NOT NULL AND job_type IS NOT NULL
    GROUP BY ALL
)
SELECT job_level, job_type, job_count,
    days[(25 * job_count + 99) // 100] AS p25_days,
    days[(50 * job_count + 99) // 100] AS p50_days,
    days[(75 * job_count + 99) // 100] AS p75_days,
    days[(95 * job_count + 99) // 100] AS p95_days
FROM sorted
