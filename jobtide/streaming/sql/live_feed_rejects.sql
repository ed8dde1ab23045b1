SELECT msg_partition, msg_offset, msg_key, msg_value, reason FROM feed_records WHERE reason IS NOT NULL
