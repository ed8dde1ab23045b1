SELECT DISTINCT msg_partition, msg_offset,
    'Offset = ' || msg_offset
        || ', Key = ' || coalesce(msg_key, 'null')
        || ', Value = ' || coalesce(msg_value, 'null') AS log_line
FROM live_feed
