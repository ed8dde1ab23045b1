SELECT *,
    (row_number() OVER (PARTITION BY job_level ORDER BY total_job_postings DESC, company))::INT AS company_rank
FROM level_companies
QUALIFY company_rank <= 5
