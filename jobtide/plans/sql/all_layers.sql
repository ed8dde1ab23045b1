WITH stored AS (
    SELECT DISTINCT ON (job_link) *
    FROM (SELECT * FROM job_postings UNION ALL SELECT * FROM delivered_postings)
    WHERE job_link <> ''
    ORDER BY ALL DESC NULLS LAST
),
postings AS (
    SELECT coalesce(l.job_location, s.job_location) AS job_location,
        coalesce(l.company, s.company) AS company,
        coalesce(l.job_type, s.job_type) AS job_type,
        regexp_extract(coalesce(l.first_seen, s.first_seen), '^\d{4}-\d\d-\d\d') AS first_day,
        regexp_extract(coalesce(l.last_processed_time, s.last_processed_time), '^\d{4}-\d\d-\d\d') AS last_day
    FROM stored s FULL JOIN live_rows l ON s.job_link = l.job_link
),
locations AS (
    SELECT job_location,
        count(*) AS job_count,
        avg(try_cast(last_day AS DATE) - try_cast(first_day AS DATE))::FLOAT AS avg_duration_days,
        count(*) FILTER (job_location ILIKE '%remote%' OR job_type ILIKE '%remote%') AS remote_job_count,
        count(DISTINCT company) AS unique_companies,
        coalesce(max(job_type), 'UNKNOWN') AS top_job_type
    FROM postings
    WHERE trim(job_location, ' ') <> ''
    GROUP BY job_location
)
SELECT request_id,
    CASE
        WHEN coalesce(lookup_key, '') = '' THEN 'bad_request'
        WHEN job_location IS NULL THEN 'not_found'
        ELSE 'ok'
    END AS status,
    job_count, avg_duration_days, remote_job_count, unique_companies, top_job_type
FROM lookup_requests LEFT JOIN locations ON lookup_key = job_location
WHERE report_kind = 'location'
