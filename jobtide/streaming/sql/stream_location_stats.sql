SELECT job_location AS location_key,
    count(*) AS job_count,
    count(*) FILTER (is_being_worked IN ('t', 'true')) AS open_count,
    count(*) FILTER (lower(job_location) LIKE '%remote%' OR lower(job_type) LIKE '%remote%') AS remote_job_count,
    count(DISTINCT company) AS unique_companies
FROM live_rows
WHERE trim(job_location, ' ') <> ''
GROUP BY job_location
