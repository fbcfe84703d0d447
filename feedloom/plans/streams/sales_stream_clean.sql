WITH RECURSIVE delivered AS (
    SELECT *, timezone('UTC', arrived_at)::DATE AS day FROM {{complete_sales}}
), watermarks AS (
    SELECT day, date_trunc('millisecond', max(max(timestamp)) OVER (
        ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - INTERVAL 10 MINUTE
        AS watermark
    FROM delivered GROUP BY day
), firsts AS (
    SELECT * FROM delivered JOIN watermarks USING (day)
    WHERE watermark IS NULL OR timestamp > watermark
    QUALIFY row_number() OVER (PARTITION BY transaction_id, day ORDER BY arrived_at, record_id) = 1
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY day) AS turn FROM firsts
), memory AS (
    SELECT transaction_id, turn, record_id, timestamp FROM turns WHERE turn = 1
    UNION ALL
    SELECT next.transaction_id, next.turn,
        if(next.watermark >= last.timestamp + INTERVAL 10 MINUTE, next.record_id, last.record_id),
        if(next.watermark >= last.timestamp + INTERVAL 10 MINUTE, next.timestamp, last.timestamp)
    FROM memory AS last
    JOIN turns AS next ON next.transaction_id = last.transaction_id AND next.turn = last.turn + 1
)
SELECT * EXCLUDE (day, watermark) FROM firsts WHERE record_id IN (SELECT record_id FROM memory)
