SELECT event_id, timestamp, source, probability, prediction
FROM {{event_scores}}
WHERE model_name = 'current'
