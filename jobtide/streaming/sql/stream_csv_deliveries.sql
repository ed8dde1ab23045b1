SELECT search_country,
    count(*) AS total_count,
    count(*) FILTER (delivered) AS delivered_count,
    count(*) FILTER (is_being_worked = 't') AS open_count,
    avg(duration)::FLOAT AS avg_duration_days
FROM (SELECT *, false AS delivered FROM dated_postings UNION ALL SELECT *, true FROM dated_delivery)
WHERE search_country IS NOT NULL
GROUP BY search_country
