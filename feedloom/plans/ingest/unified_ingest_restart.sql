WITH usable AS (
    SELECT source, record_key, timestamp,
        CASE WHEN broker_ts < TIMESTAMPTZ '2025-03-13 00:00:00+00' THEN 1 ELSE 2 END AS run
    FROM {{message_outcomes}}
    WHERE outcome = 'usable'
), newest AS (
    SELECT date_trunc('millisecond', max(timestamp)) AS timestamp
    FROM usable WHERE run = 1 GROUP BY source
), at_the_stop AS (
    SELECT min(timestamp) - INTERVAL 10 MINUTE AS watermark FROM newest HAVING count(*) = 3
)
SELECT source, record_key, min(run) AS first_run, 0::BIGINT AS repeats
FROM usable
WHERE run = 1 OR NOT EXISTS (FROM at_the_stop WHERE usable.timestamp <= watermark)
GROUP BY source, record_key
