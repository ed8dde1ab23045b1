WITH RECURSIVE ties AS (
    SELECT unnest([skill_a, skill_b]) AS skill, unnest([skill_b, skill_a]) AS other
    FROM paired_skills
    WHERE pair_count * 10 >= count_a + count_b - pair_count
),
reach (skill, origin) AS (
    SELECT skill, skill FROM ties
    UNION
    SELECT ties.other, reach.origin FROM reach JOIN ties USING (skill) WHERE reach.origin < ties.other
)
SELECT skill, min(origin) AS cluster_name, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach
GROUP BY skill
