WITH cells AS (
    SELECT column_name, cell, count(cell) OVER (PARTITION BY column_name, cell) AS copies
    FROM job_postings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
    count(copies) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INT AS max_length,
    first(cell ORDER BY copies DESC, cell) AS top_value,
    coalesce(max(copies), 0) AS top_count,
    CASE WHEN column_name IN ('first_seen', 'last_processed_time') THEN
        count(cell) - count(try_cast(regexp_extract(cell, '^\d{4}-\d\d-\d\d') AS DATE))
    END AS bad_date_count
FROM (DESCRIBE job_postings) LEFT JOIN cells USING (column_name)
GROUP BY column_name
