SELECT job_location AS location_key,
    count(*) AS job_count,
    avg(duration)::FLOAT AS avg_duration_days,
    count(*) FILTER (remote) AS remote_job_count,
    count(DISTINCT company) AS unique_companies,
    coalesce(max(job_type), 'UNKNOWN') AS top_job_type
FROM dated_postings
WHERE trim(job_location, ' ') <> ''
GROUP BY job_location
