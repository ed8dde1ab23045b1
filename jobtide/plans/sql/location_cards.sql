WITH locations AS (
    SELECT job_location,
        count(*)::VARCHAR AS job_count,
        sign(sum(duration)) * ((abs(sum(duration)) * 200 + count(duration)) // (2 * count(duration))) AS cents,
        (count(*) FILTER (remote))::VARCHAR AS remote_job_count,
        count(DISTINCT company)::VARCHAR AS unique_companies,
        CASE max(job_type) WHEN '' THEN 'N/A' ELSE coalesce(max(job_type), 'UNKNOWN') END AS top_job_type
    FROM dated_postings
    WHERE trim(job_location, ' ') <> ''
    GROUP BY job_location
)
SELECT request_id,
    CASE
        WHEN coalesce(lookup_key, '') = '' THEN 'bad_request'
        WHEN job_location IS NULL THEN 'not_found'
        ELSE 'ok'
    END AS status,
    job_count,
    CASE WHEN status = 'ok' THEN coalesce((cents::BIGINT * 0.01)::VARCHAR, 'N/A') END AS avg_duration_days,
    remote_job_count, unique_companies, top_job_type
FROM lookup_requests LEFT JOIN locations ON lookup_key = job_location
WHERE report_kind = 'location'
