SELECT event_id, timestamp, ingest_ts, source,
    CASE WHEN strlen(payload_json) <= 1024 THEN sha256(payload_json) END AS prediction_raw
FROM stored_events
