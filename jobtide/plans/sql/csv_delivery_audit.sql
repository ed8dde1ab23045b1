WITH classified AS (
    SELECT *,
        CASE dataset WHEN 'skills' THEN ['job_link', 'job_skills'] ELSE [
            'job_link', 'last_processed_time', 'got_summary', 'got_ner', 'is_being_worked', 'job_title',
            'company', 'job_location', 'first_seen', 'search_city', 'search_country', 'search_position',
            'job_level', 'job_type'
        ] END AS names,
        CASE
            WHEN is_header THEN 'header'
            WHEN line_text = '' THEN 'empty'
            WHEN fields IS NULL THEN 'malformed'
            WHEN len(fields) < len(names) THEN 'short'
            WHEN len(fields) > len(names) THEN 'long'
            ELSE 'complete'
        END AS kind
    FROM csv_lines
)
SELECT dataset, file_name,
    bool_or(is_header AND fields IS NOT DISTINCT FROM names) AS header_ok,
    count(*) FILTER (NOT is_header) AS data_lines,
    count(*) FILTER (kind = 'complete') AS complete_lines,
    count(*) FILTER (kind = 'short') AS short_lines,
    count(*) FILTER (kind = 'long') AS long_lines,
    count(*) FILTER (kind = 'malformed') AS malformed_lines,
    count(*) FILTER (kind = 'empty') AS empty_lines
FROM classified
GROUP BY dataset, file_name
