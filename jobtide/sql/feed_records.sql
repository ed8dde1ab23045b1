-- Each record of the feed once, with the reason why it is unusable or else its link.
SELECT *,
    CASE
        WHEN coalesce(msg_value, '') = '' THEN 'no_value'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN json_type(body, '$.job_link') IS DISTINCT FROM 'VARCHAR' THEN 'bad_link'
        WHEN (body ->> 'job_link') = '' THEN 'bad_link'
    END AS reason,
    CASE WHEN reason IS NULL THEN body ->> 'job_link' END AS job_link
FROM (SELECT DISTINCT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS body FROM live_feed)
