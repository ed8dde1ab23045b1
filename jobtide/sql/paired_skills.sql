-- Pairs of skills that at least three links share, with the links of each skill.
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY skill) AS links FROM link_skills)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS pair_count, a.links AS count_a, b.links AS count_b
FROM counted a JOIN counted b ON a.job_link = b.job_link AND a.skill < b.skill
GROUP BY ALL
HAVING count(*) >= 3
