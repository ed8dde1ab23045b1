WITH cells AS (
    SELECT year(first_date) AS y, month(first_date) AS m,
        coalesce(avg(duration) FILTER (delivered), avg(duration) FILTER (NOT delivered))::FLOAT AS mean
    FROM (
        SELECT first_date, duration, false AS delivered FROM dated_postings
        UNION ALL
        SELECT first_date, duration, true FROM dated_delivery
    )
    WHERE first_date IS NOT NULL
    GROUP BY ALL
)
SELECT y::VARCHAR AS year,
    max(mean) FILTER (m = 1) AS avg_duration_jan,
    max(mean) FILTER (m = 2) AS avg_duration_feb,
    max(mean) FILTER (m = 3) AS avg_duration_mar,
    max(mean) FILTER (m = 4) AS avg_duration_apr,
    max(mean) FILTER (m = 5) AS avg_duration_may,
    max(mean) FILTER (m = 6) AS avg_duration_jun,
    max(mean) FILTER (m = 7) AS avg_duration_jul,
    max(mean) FILTER (m = 8) AS avg_duration_aug,
    max(mean) FILTER (m = 9) AS avg_duration_sep,
    max(mean) FILTER (m = 10) AS avg_duration_oct,
    max(mean) FILTER (m = 11) AS avg_duration_nov,
    max(mean) FILTER (m = 12) AS avg_duration_dec
FROM cells
GROUP BY y
