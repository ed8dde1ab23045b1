WITH posted AS (SELECT job_link, count(*) AS n FROM job_postings WHERE job_link IS NOT NULL GROUP BY ALL),
listed AS (SELECT job_link, count(*) AS n FROM job_skills WHERE job_link IS NOT NULL GROUP BY ALL)
SELECT job_link, coalesce(posted.n, 0) AS posting_rows, coalesce(listed.n, 0) AS skill_rows,
    CASE WHEN posting_rows = 0 THEN 'no_posting' WHEN skill_rows = 0 THEN 'no_skills' ELSE 'repeated' END AS problem
FROM posted FULL JOIN listed USING (job_link)
WHERE posting_rows <> 1 OR skill_rows <> 1
