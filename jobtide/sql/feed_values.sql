-- Every non-null field of every usable record.
SELECT job_link, field_name, body ->> field_name AS field_value, msg_offset, msg_partition, msg_time
FROM (SELECT *, unnest(json_keys(body)) AS field_name FROM feed_records WHERE reason IS NULL)
WHERE field_value IS NOT NULL
