SELECT CASE grouping(search_country, search_city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS grain,
    search_country, search_city,
    count(*) AS total_count,
    count(*) FILTER (is_being_worked = 't') AS open_count,
    count(DISTINCT company) AS unique_companies,
    avg(duration)::FLOAT AS avg_duration_days
FROM dated_postings
GROUP BY ROLLUP (search_country, search_city)
