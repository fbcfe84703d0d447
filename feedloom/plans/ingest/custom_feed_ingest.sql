SELECT 'app' AS source, event_id, timezone('UTC', ts) AS timestamp, user_id,
    lower(coalesce(event_type, 'unknown')) AS event_type, coalesce(value, 0) AS value, props
FROM events
WHERE ts IS NOT NULL AND user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY ts DESC, user_id DESC, events.event_type DESC NULLS LAST,
        events.value DESC NULLS LAST, props DESC NULLS LAST) = 1
