-- Current rows overlaid with live values, with flags spelled 't' and 'f'.
SELECT * REPLACE (
    CASE got_summary WHEN 'true' THEN 't' WHEN 'false' THEN 'f' ELSE got_summary END AS got_summary,
    CASE got_ner WHEN 'true' THEN 't' WHEN 'false' THEN 'f' ELSE got_ner END AS got_ner,
    CASE is_being_worked WHEN 'true' THEN 't' WHEN 'false' THEN 'f' ELSE is_being_worked END AS is_being_worked
)
FROM (
    SELECT coalesce(l.job_link, s.job_link) AS job_link,
        coalesce(l.last_processed_time, s.last_processed_time) AS last_processed_time,
        coalesce(l.got_summary, s.got_summary) AS got_summary,
        coalesce(l.got_ner, s.got_ner) AS got_ner,
        coalesce(l.is_being_worked, s.is_being_worked) AS is_being_worked,
        coalesce(l.job_title, s.job_title) AS job_title,
        coalesce(l.company, s.company) AS company,
        coalesce(l.job_location, s.job_location) AS job_location,
        coalesce(l.first_seen, s.first_seen) AS first_seen,
        coalesce(l.search_city, s.search_city) AS search_city,
        coalesce(l.search_country, s.search_country) AS search_country,
        coalesce(l.search_position, s.search_position) AS search_position,
        coalesce(l.job_level, s.job_level) AS job_level,
        coalesce(l.job_type, s.job_type) AS job_type,
        CASE WHEN l.job_link IS NULL THEN 'batch' WHEN s.job_link IS NULL THEN 'live' ELSE 'both' END AS origin
    FROM current_rows s FULL JOIN live_rows l ON s.job_link = l.job_link
)
