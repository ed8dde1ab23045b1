SELECT job_link,
    nullif(trim(job_title, ' '), '') AS job_title,
    nullif(trim(company, ' '), '') AS company,
    nullif(trim(job_location, ' '), '') AS job_location,
    nullif(trim(search_city, ' '), '') AS search_city,
    nullif(trim(search_country, ' '), '') AS search_country,
    nullif(trim(search_position, ' '), '') AS search_position,
    nullif(trim(job_level, ' '), '') AS job_level,
    nullif(trim(job_type, ' '), '') AS job_type,
    first_date AS first_seen_date,
    last_date AS last_processed_date,
    duration::INT AS duration_days,
    CASE
        WHEN lower(got_summary) IN ('t', 'true') THEN true
        WHEN lower(got_summary) IN ('f', 'false') THEN false
    END AS got_summary,
    CASE
        WHEN lower(got_ner) IN ('t', 'true') THEN true
        WHEN lower(got_ner) IN ('f', 'false') THEN false
    END AS got_ner,
    CASE
        WHEN lower(is_being_worked) IN ('t', 'true') THEN true
        WHEN lower(is_being_worked) IN ('f', 'false') THEN false
    END AS is_open,
    remote AS is_remote
FROM current_rows
