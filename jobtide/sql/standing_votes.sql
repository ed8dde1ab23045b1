-- Each user's latest like or skip of each link, and the number of their votes on it.
SELECT user_id, job_link, reaction, event_time, count(*) OVER (PARTITION BY user_id, job_link) AS event_count
FROM distinct_events
WHERE user_id IS NOT NULL AND job_link <> '' AND reaction IN ('like', 'skip')
QUALIFY row_number() OVER (PARTITION BY user_id, job_link ORDER BY event_time DESC, event_id DESC) = 1
