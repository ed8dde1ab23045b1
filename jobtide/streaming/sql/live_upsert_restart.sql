SELECT job_link, count(*) AS records_applied, max(msg_offset) AS last_offset,
    is_being_worked, job_location, job_type
FROM feed_records JOIN live_rows USING (job_link)
GROUP BY ALL
