-- How often each list item meets a posting row of each level.
SELECT job_level || '_' || skill AS table_id, job_level, skill, count(*) AS skill_count
FROM job_postings JOIN listed_items USING (job_link)
WHERE job_level IS NOT NULL
GROUP BY job_level, skill
