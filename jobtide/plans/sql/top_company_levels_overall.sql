SELECT *, (row_number() OVER (ORDER BY total_job_postings DESC, job_level, company))::INT AS overall_rank
FROM level_companies
QUALIFY overall_rank <= 5
