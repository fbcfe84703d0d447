SELECT event_id, source, model_name, probability, prediction
FROM {{event_scores}}
WHERE model_name = if(ingest_ts < TIMESTAMPTZ '2025-02-24 00:00:00+00', 'current', 'candidate')
