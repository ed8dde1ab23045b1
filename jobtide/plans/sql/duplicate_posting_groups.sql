WITH RECURSIVE employed AS (
    SELECT job_link, company, skill, size
    FROM sized_skills JOIN current_rows USING (job_link)
    WHERE company <> ''
),
matches AS (
    SELECT a.job_link, b.job_link AS other
    FROM employed a JOIN employed b ON a.company = b.company AND a.skill = b.skill AND a.job_link <> b.job_link
    GROUP BY a.job_link, b.job_link, a.size, b.size
    HAVING count(*) * 5 >= (a.size + b.size - count(*)) * 4
),
reach (job_link, origin) AS (
    SELECT job_link, job_link FROM matches
    UNION
    SELECT other, origin FROM reach JOIN matches USING (job_link) WHERE origin < other
)
SELECT job_link, min(origin) AS group_link, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY job_link
