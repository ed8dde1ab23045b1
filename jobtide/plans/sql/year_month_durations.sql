SELECT year(first_date)::VARCHAR AS year,
    (avg(duration) FILTER (month(first_date) = 1))::FLOAT AS avg_duration_jan,
    (avg(duration) FILTER (month(first_date) = 2))::FLOAT AS avg_duration_feb,
    (avg(duration) FILTER (month(first_date) = 3))::FLOAT AS avg_duration_mar,
    (avg(duration) FILTER (month(first_date) = 4))::FLOAT AS avg_duration_apr,
    (avg(duration) FILTER (month(first_date) = 5))::FLOAT AS avg_duration_may,
    (avg(duration) FILTER (month(first_date) = 6))::FLOAT AS avg_duration_jun,
    (avg(duration) FILTER (month(first_date) = 7))::FLOAT AS avg_duration_jul,
    (avg(duration) FILTER (month(first_date) = 8))::FLOAT AS avg_duration_aug,
    (avg(duration) FILTER (month(first_date) = 9))::FLOAT AS avg_duration_sep,
    (avg(duration) FILTER (month(first_date) = 10))::FLOAT AS avg_duration_oct,
    (avg(duration) FILTER (month(first_date) = 11))::FLOAT AS avg_duration_nov,
    (avg(duration) FILTER (month(first_date) = 12))::FLOAT AS avg_duration_dec
FROM dated_postings
WHERE first_seen IS NOT NULL
GROUP BY ALL
