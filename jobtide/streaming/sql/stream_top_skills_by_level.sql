SELECT job_level, skill, count(*) AS posting_count,
    (row_number() OVER (PARTITION BY job_level ORDER BY count(*) DESC, skill))::INT AS skill_rank
FROM live_rows JOIN link_skills USING (job_link)
WHERE job_level IS NOT NULL
GROUP BY job_level, skill
QUALIFY skill_rank <= 5
