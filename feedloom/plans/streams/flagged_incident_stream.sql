WITH flagged AS (
    SELECT source, timestamp, probability,
        if(json_valid(payload_json), payload_json, NULL)
            ->> if(source = 'web', '$.ip', '$.user_id') AS actor
    FROM {{event_scores}}
    WHERE model_name = 'current' AND prediction = 1
), marked AS (
    SELECT *, timestamp > INTERVAL 30 MINUTE
        + lag(timestamp) OVER (PARTITION BY source, actor ORDER BY timestamp) AS is_new
    FROM flagged
    WHERE actor IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (is_new) OVER (PARTITION BY source, actor ORDER BY timestamp) AS incident
    FROM marked
)
SELECT source, actor, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS events,
    max(probability) AS max_probability
FROM numbered
GROUP BY source, actor, incident
HAVING ended_at + INTERVAL 30 MINUTE
    <= (SELECT date_trunc('millisecond', max(timestamp)) - INTERVAL 10 MINUTE FROM stored_events)
