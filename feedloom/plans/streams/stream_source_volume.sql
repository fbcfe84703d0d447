SELECT source, time_bucket(INTERVAL 1 HOUR, timestamp) AS window_start, count(*) AS events,
    coalesce(sum(strlen(payload_json)), 0)::BIGINT AS payload_bytes,
    count(*) FILTER (ingest_ts > timestamp + INTERVAL 10 MINUTE) AS delayed_events
FROM stored_events
WHERE window_start + INTERVAL 1 HOUR <= (
    SELECT date_trunc('millisecond', max(timestamp)) - INTERVAL 10 MINUTE FROM stored_events)
GROUP BY ALL
