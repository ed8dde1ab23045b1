SELECT job_location AS location_key, skill, count(*) AS posting_count,
    (row_number() OVER (PARTITION BY job_location ORDER BY count(*) DESC, skill))::INT AS skill_rank
FROM current_rows JOIN link_skills USING (job_link)
WHERE trim(job_location, ' ') <> ''
GROUP BY job_location, skill
QUALIFY skill_rank <= 5
