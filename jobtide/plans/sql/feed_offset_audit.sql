WITH records AS (
    SELECT msg_partition, msg_offset, count(*) AS copies,
        msg_offset - lag(msg_offset) OVER sent > 1 AS after_gap,
        msg_time < max(msg_time) OVER sent AS late
    FROM live_feed
    GROUP BY msg_partition, msg_offset, msg_time
    WINDOW sent AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
SELECT msg_partition,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    count(*) AS record_count,
    (sum(copies) - count(*))::BIGINT AS redelivered_rows,
    last_offset - first_offset + 1 - record_count AS missing_offsets,
    count(*) FILTER (after_gap) AS gap_count,
    count(*) FILTER (late) AS late_records
FROM records
GROUP BY msg_partition
