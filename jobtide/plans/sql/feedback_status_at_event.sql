SELECT e.event_id, e.job_link, e.reaction, v.field_value AS is_being_worked, v.msg_time AS status_time
FROM distinct_events e
LEFT JOIN feed_values v
    ON v.job_link = e.job_link AND v.field_name = 'is_being_worked' AND v.msg_time <= e.event_time
QUALIFY row_number() OVER (
    PARTITION BY e.event_id ORDER BY v.msg_time DESC, v.msg_offset DESC, v.msg_partition DESC
) = 1
