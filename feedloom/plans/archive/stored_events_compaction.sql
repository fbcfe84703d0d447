SELECT source, timezone('UTC', ingest_ts)::DATE AS ingest_date, count(*) AS events,
    coalesce(sum(strlen(payload_json)), 0)::BIGINT AS payload_bytes,
    min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp,
    min(event_id) AS min_event_id, max(event_id) AS max_event_id
FROM stored_events
GROUP BY ALL
