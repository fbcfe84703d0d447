-- The log-odds z of every stored event under every model.
WITH terms AS (
    SELECT DISTINCT event_id, lower(unnest(regexp_extract_all(payload_json, '[A-Za-z]+'))) AS term
    FROM stored_events
    UNION ALL SELECT event_id, '(bias)' FROM stored_events
), sums AS (
    SELECT event_id, model_name, sum(weight) AS z
    FROM terms JOIN model_terms USING (term)
    GROUP BY ALL
), pairs AS (
    SELECT *, unnest((SELECT list(DISTINCT model_name) FROM model_terms)) AS model_name
    FROM stored_events
)
SELECT pairs.*, coalesce(sums.z, 0) AS z,
    1 / (1 + exp(-coalesce(sums.z, 0))) AS probability,
    (coalesce(sums.z, 0) > 0)::DOUBLE AS prediction
FROM pairs LEFT JOIN sums USING (event_id, model_name)
