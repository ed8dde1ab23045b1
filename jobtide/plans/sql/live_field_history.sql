WITH changes AS (
    SELECT * FROM feed_values
    WHERE field_name <> 'job_link'
    QUALIFY field_value IS DISTINCT FROM
        lag(field_value) OVER (PARTITION BY job_link, field_name ORDER BY msg_offset, msg_partition)
)
SELECT job_link, field_name, (row_number() OVER versions)::INT AS version_no, field_value,
    msg_time AS valid_from, lead(msg_time) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY job_link, field_name ORDER BY msg_offset, msg_partition)
