SELECT event_id, source,
    coalesce(prediction_raw, if(strlen(payload_json) <= 1024, sha256(payload_json), NULL))
        AS prediction_raw,
    scored_events.prediction_raw IS NULL AND payload_json IS NOT NULL AS retried
FROM scored_events
