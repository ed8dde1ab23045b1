SELECT * EXCLUDE (first_date, last_date, duration, remote, delivered),
    CASE
        WHEN NOT delivered THEN 'kept'
        WHEN bool_and(delivered) OVER (PARTITION BY job_link) THEN 'inserted'
        ELSE 'updated'
    END AS outcome
FROM (SELECT *, false AS delivered FROM dated_postings UNION ALL SELECT *, true FROM dated_delivery)
WHERE job_link <> ''
QUALIFY row_number() OVER (
    PARTITION BY job_link
    ORDER BY last_date DESC NULLS LAST, delivered DESC,
        last_processed_time DESC NULLS LAST, got_summary DESC NULLS LAST, got_ner DESC NULLS LAST,
        is_being_worked DESC NULLS LAST, job_title DESC NULLS LAST, company DESC NULLS LAST,
        job_location DESC NULLS LAST, first_seen DESC NULLS LAST, search_city DESC NULLS LAST,
        search_country DESC NULLS LAST, search_position DESC NULLS LAST, job_level DESC NULLS LAST,
        job_type DESC NULLS LAST
) = 1
