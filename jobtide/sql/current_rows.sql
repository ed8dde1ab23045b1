-- Each non-empty link's greatest stored row.
SELECT * FROM dated_postings
WHERE job_link <> ''
QUALIFY row_number() OVER (
    PARTITION BY job_link
    ORDER BY last_processed_time DESC NULLS LAST, got_summary DESC NULLS LAST, got_ner DESC NULLS LAST,
        is_being_worked DESC NULLS LAST, job_title DESC NULLS LAST, company DESC NULLS LAST,
        job_location DESC NULLS LAST, first_seen DESC NULLS LAST, search_city DESC NULLS LAST,
        search_country DESC NULLS LAST, search_position DESC NULLS LAST, job_level DESC NULLS LAST,
        job_type DESC NULLS LAST
) = 1
