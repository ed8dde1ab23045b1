WITH counts AS (
    SELECT user_id, skill,
        count(*) FILTER (reaction = 'like') AS like_count,
        count(*) FILTER (reaction = 'skip') AS skip_count
    FROM standing_votes JOIN link_skills USING (job_link)
    GROUP BY ALL
)
SELECT *,
    (row_number() OVER (PARTITION BY user_id ORDER BY like_count DESC, skip_count, skill))::INT AS skill_rank
FROM counts
WHERE like_count > 0
QUALIFY skill_rank <= 10
