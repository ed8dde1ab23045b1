WITH steps AS (
    SELECT *, event_time > lag(event_time) OVER visits + INTERVAL 30 MINUTES AS opens
    FROM distinct_events
    WHERE user_id IS NOT NULL
    WINDOW visits AS (PARTITION BY user_id ORDER BY event_time, event_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS session_no
    FROM steps
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS event_count,
    count(*) FILTER (reaction = 'like') AS like_count,
    count(*) FILTER (reaction = 'skip') AS skip_count
FROM numbered
GROUP BY user_id, session_no
