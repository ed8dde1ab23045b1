WITH used AS (
    SELECT job_link, job_level, skill
    FROM current_rows JOIN link_skills USING (job_link)
    WHERE job_level IS NOT NULL
),
levels AS (SELECT job_level, count(DISTINCT job_link) AS links FROM used GROUP BY job_level),
counts AS (
    SELECT job_level, skill, count(*) AS level_count,
        (sum(count(*)) OVER (PARTITION BY skill))::BIGINT AS overall_count
    FROM used
    GROUP BY job_level, skill
)
SELECT counts.*,
    level_count / overall_count * (SELECT sum(links) FROM levels) / links AS lift,
    (row_number() OVER (
        PARTITION BY job_level ORDER BY level_count / overall_count DESC, level_count DESC, skill
    ))::INT AS skill_rank
FROM counts JOIN levels USING (job_level)
WHERE level_count >= 5
QUALIFY skill_rank <= 10
