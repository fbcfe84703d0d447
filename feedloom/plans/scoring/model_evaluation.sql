WITH judged AS (
    SELECT model_name, source, z, label
    FROM {{event_scores}} JOIN event_labels USING (event_id)
    WHERE label IN (0, 1)
), areas AS (
    SELECT model_name, source, avg((1 + sign(positive.z - negative.z)) / 2) AS auc
    FROM judged AS positive JOIN judged AS negative USING (model_name, source)
    WHERE positive.label = 1 AND negative.label = 0
    GROUP BY ALL
)
SELECT model_name, source,
    count(*) FILTER (z > 0 AND label = 1) AS true_positives,
    count(*) FILTER (z > 0 AND label = 0) AS false_positives,
    count(*) FILTER (z <= 0 AND label = 0) AS true_negatives,
    count(*) FILTER (z <= 0 AND label = 1) AS false_negatives,
    any_value(auc) AS auc
FROM judged LEFT JOIN areas USING (model_name, source)
GROUP BY ALL
