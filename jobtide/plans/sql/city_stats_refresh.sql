WITH figures AS (
    SELECT search_city, delivered,
        count(*) FILTER (is_being_worked = 't') AS open_count,
        count(*) AS total_count,
        avg(duration)::FLOAT AS avg_duration_days
    FROM (SELECT *, false AS delivered FROM dated_postings UNION ALL SELECT *, true FROM dated_delivery)
    WHERE search_city IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (delivered),
    CASE
        WHEN NOT delivered THEN 'kept'
        WHEN count(*) OVER (PARTITION BY search_city) = 2 THEN 'replaced'
        ELSE 'inserted'
    END AS outcome
FROM figures
QUALIFY row_number() OVER (PARTITION BY search_city ORDER BY delivered DESC) = 1
