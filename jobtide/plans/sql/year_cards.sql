WITH means AS (
    SELECT year(first_date)::VARCHAR AS y, month(first_date) AS m, avg(duration)::FLOAT AS mean
    FROM dated_postings
    GROUP BY ALL
),
months AS (SELECT y, unnest(range(1, 13)) AS m FROM (SELECT DISTINCT y FROM means))
SELECT request_id,
    CASE
        WHEN coalesce(lookup_key, '') = '' THEN 'bad_request'
        WHEN y IS NULL THEN 'not_found'
        ELSE 'ok'
    END AS status,
    coalesce(m, 0)::INT AS month_no,
    monthname(make_date(2000, m, 1)) AS month_name,
    mean AS avg_duration_days
FROM lookup_requests LEFT JOIN (SELECT * FROM months LEFT JOIN means USING (y, m)) ON lookup_key = y
WHERE report_kind = 'year'
