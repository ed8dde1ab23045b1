SELECT job_link, msg_offset AS first_offset, msg_time AS announced_at,
    body ->> 'job_title' AS job_title,
    body ->> 'company' AS company,
    body ->> 'job_location' AS job_location,
    body ->> 'job_level' AS job_level
FROM feed_records ANTI JOIN job_postings USING (job_link)
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY job_link ORDER BY msg_offset, msg_partition) = 1
