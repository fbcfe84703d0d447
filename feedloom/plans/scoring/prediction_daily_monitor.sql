WITH scores AS {{event_scores}}
SELECT deployed.source, timezone('UTC', deployed.ingest_ts)::DATE AS ingest_date,
    count(*) AS events,
    count(*) FILTER (deployed.z > 0) AS current_flagged,
    count(*) FILTER (candidate.z > 0) AS candidate_flagged,
    count(*) FILTER (deployed.prediction <> candidate.prediction) AS disagreements,
    avg(deployed.probability) AS current_mean, avg(candidate.probability) AS candidate_mean
FROM scores AS deployed JOIN scores AS candidate USING (event_id)
WHERE deployed.model_name = 'current' AND candidate.model_name = 'candidate'
GROUP BY ALL
