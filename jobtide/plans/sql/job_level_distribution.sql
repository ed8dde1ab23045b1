SELECT job_level,
    count(*) AS job_count,
    count(*) / sum(count(*)) OVER () AS share,
    count(DISTINCT company) AS unique_companies
FROM job_postings
WHERE job_level IS NOT NULL
GROUP BY job_level
