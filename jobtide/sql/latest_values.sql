-- The latest non-null value of each field of each live link.
SELECT job_link, field_name, field_value
FROM feed_values
QUALIFY row_number() OVER (PARTITION BY job_link, field_name ORDER BY msg_offset DESC, msg_partition DESC) = 1
