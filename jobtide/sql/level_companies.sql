-- Stored rows per level and company.
SELECT job_level, company, count(*) AS total_job_postings
FROM job_postings
WHERE job_level IS NOT NULL AND company IS NOT NULL
GROUP BY ALL
