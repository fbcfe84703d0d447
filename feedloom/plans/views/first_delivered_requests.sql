-- The cleaned copies of each request in the first daily delivery that has it on time.
WITH delivered AS (
    SELECT *, timezone('UTC', arrived_at)::DATE AS delivery_day FROM {{complete_web}}
), watermarks AS (
    SELECT delivery_day, date_trunc('millisecond', max(max(timestamp)) OVER (
        ORDER BY delivery_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
        - INTERVAL 10 MINUTE AS watermark
    FROM delivered GROUP BY delivery_day
)
SELECT record_id, timestamp, ip, upper(coalesce(method, 'GET')) AS method, url,
    coalesce(status, 0) AS status, user_agent, session_id, delivery_day
FROM delivered JOIN watermarks USING (delivery_day)
WHERE watermark IS NULL OR timestamp > watermark
QUALIFY delivery_day = min(delivery_day) OVER (PARTITION BY session_id, timestamp)
