WITH employers AS (
    SELECT job_location, company, count(*) AS postings,
        count(*) / sum(count(*)) OVER (PARTITION BY job_location) AS part
    FROM job_postings
    WHERE company IS NOT NULL AND trim(job_location, ' ') <> ''
    GROUP BY job_location, company
)
SELECT job_location AS location_key,
    sum(postings)::BIGINT AS job_count,
    first(company ORDER BY postings DESC, company) AS top_company,
    max(part) AS top_share,
    sum(part * part) AS concentration
FROM employers
GROUP BY job_location
