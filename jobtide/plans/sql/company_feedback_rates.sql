SELECT company,
    count(*) FILTER (reaction = 'like') AS like_count,
    count(*) FILTER (reaction = 'skip') AS skip_count,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT job_link) AS posting_count,
    like_count / count(*) AS like_rate
FROM standing_votes JOIN current_rows USING (job_link)
WHERE company IS NOT NULL
GROUP BY company
