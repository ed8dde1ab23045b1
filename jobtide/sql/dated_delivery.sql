-- The delivered rows with their dates, their duration and whether they are remote.
SELECT *,
    try_cast(regexp_extract(first_seen, '^\d{4}-\d\d-\d\d') AS DATE) AS first_date,
    try_cast(regexp_extract(last_processed_time, '^\d{4}-\d\d-\d\d') AS DATE) AS last_date,
    last_date - first_date AS duration,
    coalesce(lower(job_location) LIKE '%remote%' OR lower(job_type) LIKE '%remote%', false) AS remote
FROM delivered_postings
