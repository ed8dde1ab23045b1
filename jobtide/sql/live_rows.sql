-- One row per live link with the latest value of each posting field.
SELECT job_link,
    max(field_value) FILTER (field_name = 'last_processed_time') AS last_processed_time,
    max(field_value) FILTER (field_name = 'got_summary') AS got_summary,
    max(field_value) FILTER (field_name = 'got_ner') AS got_ner,
    max(field_value) FILTER (field_name = 'is_being_worked') AS is_being_worked,
    max(field_value) FILTER (field_name = 'job_title') AS job_title,
    max(field_value) FILTER (field_name = 'company') AS company,
    max(field_value) FILTER (field_name = 'job_location') AS job_location,
    max(field_value) FILTER (field_name = 'first_seen') AS first_seen,
    max(field_value) FILTER (field_name = 'search_city') AS search_city,
    max(field_value) FILTER (field_name = 'search_country') AS search_country,
    max(field_value) FILTER (field_name = 'search_position') AS search_position,
    max(field_value) FILTER (field_name = 'job_level') AS job_level,
    max(field_value) FILTER (field_name = 'job_type') AS job_type
FROM latest_values
GROUP BY job_link
