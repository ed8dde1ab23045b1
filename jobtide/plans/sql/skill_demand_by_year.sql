WITH used AS (
    SELECT job_link, year(first_date)::INT AS posting_year, skill
    FROM current_rows JOIN link_skills USING (job_link)
),
years AS (SELECT posting_year, count(DISTINCT job_link) AS links FROM used GROUP BY posting_year),
shares AS (
    SELECT skill, posting_year, count(*) AS posting_count, count(*) / links AS share
    FROM used JOIN years USING (posting_year)
    GROUP BY skill, posting_year, links
)
SELECT s.*, CASE WHEN y.links > 0 THEN coalesce(p.share, 0) END AS previous_share
FROM shares s
LEFT JOIN years y ON y.posting_year = s.posting_year - 1
LEFT JOIN shares p ON p.posting_year = s.posting_year - 1 AND p.skill = s.skill
