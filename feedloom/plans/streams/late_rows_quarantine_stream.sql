WITH delivered AS (
    SELECT *, timezone('UTC', arrived_at)::DATE AS delivery_day FROM {{timed_rows}}
), newest AS (
    SELECT later.delivery_day, earlier.source, max(earlier.timestamp) AS timestamp
    FROM (SELECT DISTINCT delivery_day FROM delivered) AS later
    JOIN delivered AS earlier ON earlier.delivery_day < later.delivery_day
    GROUP BY ALL
), watermarks AS (
    SELECT delivery_day, date_trunc('millisecond', min(timestamp)) - INTERVAL 10 MINUTE AS watermark
    FROM newest GROUP BY delivery_day HAVING count(*) = 3
)
SELECT DISTINCT source, record_id, timestamp, delivery_day, watermark
FROM delivered JOIN watermarks USING (delivery_day)
WHERE timestamp <= watermark
