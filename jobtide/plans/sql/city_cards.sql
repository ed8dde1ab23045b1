WITH cities AS (
    SELECT search_city,
        (count(*) FILTER (is_being_worked = 't'))::VARCHAR AS open_count,
        count(*)::VARCHAR AS total_count,
        sign(sum(duration)) * ((abs(sum(duration)) * 200 + count(duration)) // (2 * count(duration))) AS cents
    FROM dated_postings
    WHERE search_city <> ''
    GROUP BY search_city
)
SELECT request_id,
    CASE
        WHEN coalesce(lookup_key, '') = '' THEN 'bad_request'
        WHEN search_city IS NULL THEN 'not_found'
        ELSE 'ok'
    END AS status,
    open_count, total_count,
    CASE WHEN status = 'ok' THEN coalesce((cents::BIGINT * 0.01)::VARCHAR, 'N/A') END AS avg_duration_days
FROM lookup_requests LEFT JOIN cities ON lookup_key = search_city
WHERE report_kind = 'city'
