WITH delivered AS (
    SELECT job_link, unnest(string_split(job_skills, ',')) AS skill FROM delivered_skills WHERE job_link <> ''
)
SELECT job_link, skill, 'stored' AS origin FROM listed_items ANTI JOIN delivered USING (job_link)
UNION ALL
SELECT job_link, skill, 'delivered' FROM delivered
