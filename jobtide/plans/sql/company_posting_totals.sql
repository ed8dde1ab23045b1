SELECT company,
    count(*) AS total_job_postings,
    count(DISTINCT job_level) AS level_count,
    rank() OVER (ORDER BY count(*) DESC) AS company_rank
FROM job_postings
WHERE company IS NOT NULL
GROUP BY company
