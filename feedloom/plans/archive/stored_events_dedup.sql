WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload_json) THEN payload_json::JSON END AS doc
    FROM stored_events
), keyed AS (
    SELECT *, CASE WHEN json_type(doc) = 'OBJECT' THEN CASE source
        WHEN 'web' THEN epoch_us(timestamp) || coalesce('|' || (doc ->> '$.session_id'), '')
        WHEN 'sales' THEN doc ->> '$.transaction_id'
        WHEN 'social' THEN doc ->> '$.post_id'
    END END AS record_key
    FROM documents
)
SELECT event_id, timestamp, ingest_ts, source, payload_json, count(*) OVER record AS copies
FROM keyed
WINDOW record AS (PARTITION BY source, record_key, CASE WHEN record_key IS NULL THEN event_id END)
QUALIFY row_number() OVER (record ORDER BY ingest_ts DESC, event_id DESC) = 1
