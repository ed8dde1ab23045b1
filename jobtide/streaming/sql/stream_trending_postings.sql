WITH likes AS (
    SELECT user_id, job_link,
        to_timestamp((floor(epoch(event_time) / 21600) - unnest(range(4))) * 21600) AS window_start
    FROM feedback_events
    WHERE user_id IS NOT NULL AND job_link <> '' AND reaction = 'like'
)
SELECT window_start, job_link, count(DISTINCT user_id) AS liking_users,
    (row_number() OVER (PARTITION BY window_start ORDER BY liking_users DESC, job_link))::INT AS trend_rank
FROM likes
GROUP BY window_start, job_link
QUALIFY trend_rank <= 10
