WITH months AS (
    SELECT search_country, date_trunc('month', first_date)::DATE AS month_start,
        count(*) AS job_count, avg(remote::INT) AS remote_share
    FROM dated_postings
    WHERE search_country IS NOT NULL AND first_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
    coalesce(pm.job_count, 0) AS previous_month_count,
    coalesce(py.job_count, 0) AS previous_year_count,
    (sum(m.job_count) OVER so_far)::BIGINT AS year_to_date_count
FROM months m
LEFT JOIN months pm ON pm.search_country = m.search_country AND pm.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months py ON py.search_country = m.search_country AND py.month_start = m.month_start - INTERVAL 1 YEAR
WINDOW so_far AS (PARTITION BY m.search_country, year(m.month_start) ORDER BY m.month_start)
