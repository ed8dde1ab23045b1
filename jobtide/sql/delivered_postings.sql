-- The accepted records of the postings delivery.
SELECT
    fields[1] AS job_link, fields[2] AS last_processed_time, fields[3] AS got_summary,
    fields[4] AS got_ner, fields[5] AS is_being_worked, fields[6] AS job_title,
    fields[7] AS company, fields[8] AS job_location, fields[9] AS first_seen,
    fields[10] AS search_city, fields[11] AS search_country, fields[12] AS search_position,
    fields[13] AS job_level, fields[14] AS job_type
FROM csv_lines
WHERE dataset = 'postings' AND NOT is_header AND line_text <> '' AND fields IS NOT NULL
