WITH used AS (SELECT job_link, job_level, skill FROM current_rows JOIN link_skills USING (job_link)),
levels AS (SELECT job_level, count(DISTINCT job_link) AS links FROM used GROUP BY job_level)
SELECT job_level, skill, count(*) AS posting_count, count(*) / links AS share
FROM used JOIN levels USING (job_level)
GROUP BY job_level, skill, links
