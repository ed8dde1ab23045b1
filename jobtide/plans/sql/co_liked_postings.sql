WITH likes AS (
    SELECT user_id, job_link, count(*) OVER (PARTITION BY job_link) AS fans
    FROM standing_votes
    WHERE reaction = 'like'
),
pairs AS (
    SELECT a.job_link, b.job_link AS other_link, count(*) AS shared_users,
        count(*) / (a.fans + b.fans - count(*)) AS similarity
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.job_link <> b.job_link
    GROUP BY a.job_link, b.job_link, a.fans, b.fans
    HAVING count(*) >= 2
)
SELECT *,
    (row_number() OVER (
        PARTITION BY job_link ORDER BY similarity DESC, shared_users DESC, other_link
    ))::INT AS match_rank
FROM pairs
QUALIFY match_rank <= 5
