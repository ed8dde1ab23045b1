WITH announced AS (
    SELECT job_link, min(msg_time) AS announced_at FROM feed_records WHERE reason IS NULL GROUP BY job_link
)
SELECT a.job_link, announced_at,
    count(*) FILTER (reaction = 'like') AS like_count,
    count(*) FILTER (reaction = 'skip') AS skip_count,
    min(event_time) FILTER (reaction = 'like') AS first_like_at
FROM announced a
LEFT JOIN distinct_events e
    ON e.job_link = a.job_link AND event_time >= announced_at AND event_time < announced_at + INTERVAL 24 HOURS
GROUP BY a.job_link, announced_at
