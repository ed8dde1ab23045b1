WITH RECURSIVE total AS (SELECT count(DISTINCT job_link) AS links FROM link_skills),
held (job_link, bundle, last_skill, bundle_size) AS (
    SELECT job_link, skill, skill, 1 FROM link_skills
    UNION ALL
    SELECT held.job_link, bundle || ',' || skill, skill, bundle_size + 1
    FROM held JOIN link_skills ON link_skills.job_link = held.job_link AND skill > last_skill
    QUALIFY count(*) OVER (PARTITION BY bundle, skill) >= (SELECT greatest(10, links / 1000) FROM total)
)
SELECT bundle, bundle_size, count(*) AS posting_count, count(*) / (SELECT links FROM total) AS support
FROM held
WHERE bundle_size >= 2
GROUP BY bundle, bundle_size
