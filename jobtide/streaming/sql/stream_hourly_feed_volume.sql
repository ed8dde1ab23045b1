SELECT to_timestamp(floor(epoch(msg_time) / 3600) * 3600) AS hour_start,
    count(*) AS record_count,
    count(reason) AS rejected_count,
    count(DISTINCT job_link) AS posting_count
FROM feed_records
GROUP BY ALL
