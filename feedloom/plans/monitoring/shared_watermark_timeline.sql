WITH marks AS (
    SELECT source, time_bucket(INTERVAL 1 MINUTE, arrived_at) AS minute_start,
        date_trunc('millisecond', timestamp) - INTERVAL 10 MINUTE AS mark
    FROM {{timed_rows}}
), timeline AS (
    SELECT DISTINCT minute_start,
        max(mark) FILTER (source = 'web') OVER so_far AS web_watermark,
        max(mark) FILTER (source = 'sales') OVER so_far AS sales_watermark,
        max(mark) FILTER (source = 'social') OVER so_far AS social_watermark
    FROM marks
    WINDOW so_far AS (ORDER BY minute_start)
)
SELECT *,
    CASE WHEN web_watermark IS NOT NULL AND sales_watermark IS NOT NULL
            AND social_watermark IS NOT NULL
        THEN least(web_watermark, sales_watermark, social_watermark) END AS shared_watermark,
    CASE
        WHEN sales_watermark IS NOT DISTINCT FROM shared_watermark THEN 'sales'
        WHEN social_watermark IS NOT DISTINCT FROM shared_watermark THEN 'social'
        ELSE 'web'
    END AS held_by
FROM timeline
