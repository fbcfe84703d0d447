SELECT model_name, least(floor(probability * 10), 9)::INT AS band, count(*) AS events,
    avg(probability) AS mean_probability, avg(label) AS abusive_share
FROM {{event_scores}} JOIN event_labels USING (event_id)
WHERE label IN (0, 1)
GROUP BY ALL
