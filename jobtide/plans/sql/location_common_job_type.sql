WITH types AS (
    SELECT job_location, job_type, count(*) AS all_rows, count(job_type) AS type_count
    FROM job_postings
    WHERE trim(job_location, ' ') <> ''
    GROUP BY ALL
)
SELECT job_location AS location_key,
    (sum(all_rows) OVER (PARTITION BY job_location))::BIGINT AS job_count,
    coalesce(job_type, 'UNKNOWN') AS common_job_type,
    type_count
FROM types
QUALIFY row_number() OVER (PARTITION BY job_location ORDER BY type_count DESC, job_type) = 1
