SELECT search_country,
    count(*) FILTER (is_being_worked = 't') AS open_count,
    count(*) AS total_count,
    avg(duration)::FLOAT AS avg_duration_days
FROM dated_postings
WHERE search_country IS NOT NULL
GROUP BY search_country
